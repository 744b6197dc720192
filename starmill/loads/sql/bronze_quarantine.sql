SELECT table_name, file_name, line_text, reason, file_failed FROM delivered_lines WHERE reason IS NOT NULL
