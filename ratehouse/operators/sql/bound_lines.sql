-- The lines after the header, with their file's column names and the places of the required ones.
SELECT *, coalesce(least(entity_at, code_at, year_at, rate_at) > 0, false) AS usable
FROM (SELECT * FROM {{csv_fields}} WHERE line_no <> 1)
LEFT JOIN (
    SELECT file_id,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN fields] AS names,
           coalesce(list_position(names, 'entity'), 0) AS entity_at,
           coalesce(list_position(names, 'code'), 0) AS code_at,
           coalesce(list_position(names, 'year'), 0) AS year_at,
           coalesce(list_position(
               names, 'unemployment, total (% of total labor force) (modeled ilo estimate)'
           ), 0) AS rate_at
    FROM {{csv_fields}}
    WHERE line_no = 1
) USING (file_id)
