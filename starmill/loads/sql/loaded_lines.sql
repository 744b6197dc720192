-- The good lines of the files that did not fail.
SELECT table_name, file_name, fields FROM delivered_lines WHERE reason IS NULL AND NOT file_failed
