SELECT file_id, line_no, load_date, reason, line_text
FROM {{judged_lines}}
WHERE reason IS NOT NULL
