-- The lines after the header, with the reason why each is rejected; null if it is landed.
SELECT *,
       CASE WHEN line_text = '' THEN 'empty'
            WHEN len(fields) IS DISTINCT FROM 4 THEN 'structure'
            WHEN NOT regexp_full_match(fields[3], '[0-9]{0,9}') THEN 'year'
            WHEN NOT regexp_full_match(fields[4], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'rate'
       END AS reason
FROM {{csv_fields}}
WHERE line_no <> 1
