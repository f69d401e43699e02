SELECT file_id, load_date,
       count(*) FILTER (reason IS NULL) AS landed_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND fields[4] = '') AS null_rates,
       count(DISTINCT fields[1]) FILTER (reason IS NULL AND fields[1] <> '') AS entity_count
FROM {{judged_lines}}
GROUP BY file_id, load_date
