SELECT load_date, nullif(fields[1], '') AS entity, nullif(fields[2], '') AS code,
       try_cast(fields[3] AS INT) AS year, try_cast(fields[4] AS DOUBLE) AS rate
FROM {{judged_lines}}
WHERE reason IS NULL
