SELECT file_id, line_no, load_date, status, kept[entity_at] AS entity, kept[code_at] AS code,
       kept[year_at]::INT AS year, kept[rate_at]::DOUBLE AS rate,
       [kept[place] FOR place IN range(1, len(kept) + 1)
        IF place NOT IN (entity_at, code_at, year_at, rate_at)] AS extra_values
FROM (
    SELECT *,
           CASE WHEN NOT usable THEN 'file_refused'
                WHEN len(fields) = len(names)
                     AND regexp_full_match(fields[year_at], '[0-9]{0,9}')
                     AND regexp_full_match(fields[rate_at], '(-?[0-9]+(\.[0-9]+)?)?') THEN 'landed'
                ELSE 'malformed'
           END AS status,
           IF(status = 'landed', [nullif(field, '') FOR field IN fields], NULL) AS kept
    FROM {{bound_lines}}
)
