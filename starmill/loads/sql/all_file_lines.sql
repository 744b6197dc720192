SELECT 'source_file_lines' AS delivery, * FROM source_file_lines
UNION ALL
SELECT 'trial_file_lines', * FROM trial_file_lines
