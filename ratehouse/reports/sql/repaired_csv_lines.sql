SELECT * REPLACE (load_date::VARCHAR AS load_date, year::BIGINT AS year)
FROM {{mendable_lines}}
WHERE repair <> 'none'
