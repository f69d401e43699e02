-- The rows of "landed", which the caller defines, that have a year: their stored rate, and a flag
-- for each rule of the fact table.
SELECT *,
       date_invalid OR entity_null OR entity_length OR code_length OR year_range OR rate_range
           AS broken
FROM (
    SELECT *,
           IF(abs(rate) < 5e-7, 0, try_cast(rate::VARCHAR AS DECIMAL(10,6)))::DECIMAL(10,6)
               AS unemployment_rate,
           (try_cast(load_date AS DATE)::VARCHAR IS DISTINCT FROM load_date)
               OR length(load_date) <> 10 AS date_invalid,
           entity IS NULL AS entity_null,
           coalesce(length(entity) > 255, false) AS entity_length,
           coalesce(length(code) > 10, false) AS code_length,
           try_cast(year AS INT) IS NULL AS year_range,
           rate IS NOT NULL AND unemployment_rate IS NULL AS rate_range
    FROM landed
    WHERE year IS NOT NULL
)
