-- csv_lines with each line's unquoted fields; null where the quoting is broken.
SELECT file_id, load_date, line_no, line_text, content,
       CASE WHEN array_to_string(pieces, '') = content || ',' THEN
           [IF(piece[1] = '"', replace(piece[2:-3], '""', '"'), piece[:-2]) FOR piece IN pieces]
       END AS fields
FROM (
    SELECT *,
           IF(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text) AS content,
           regexp_extract_all(content || ',', '"(?:[^"]|"")*",|[^",][^,]*,|,') AS pieces
    FROM csv_lines
)
