SELECT file_id, line_no, reason, line FROM record_lines WHERE reason IS NOT NULL
