SELECT * EXCLUDE (delivery) FROM judged_lines WHERE delivery = 'source_file_lines'
