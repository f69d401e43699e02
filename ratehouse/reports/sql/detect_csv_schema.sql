WITH cells AS (
    SELECT file_id, line_no, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS column_no, unnest(fields) AS text
    FROM {{csv_fields}}
    WHERE content <> ''
)
SELECT header.file_id, header.column_no, header.text AS column_name,
       CASE WHEN bool_and(regexp_full_match(cell.text, '-?[0-9]{1,18}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell.text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
       END AS detected_type,
       count(cell.text) AS value_count,
       header.text IS NOT DISTINCT FROM [
           'Entity', 'Code', 'Year',
           'Unemployment, total (% of total labor force) (modeled ILO estimate)'
       ][header.column_no] AS as_expected
FROM (SELECT * FROM cells WHERE line_no = 1) header
LEFT JOIN (SELECT * FROM cells WHERE line_no <> 1 AND text <> '') cell
    USING (file_id, width, column_no)
GROUP BY header.file_id, header.column_no, header.text
