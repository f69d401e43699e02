-- What importing the history "given", which the caller defines, finds and stores.
WITH ods_rates AS (
    SELECT try_cast(load_date AS DATE) AS load_date, entity, code, try_cast(year AS INT) AS year,
           IF(abs(rate) < 5e-7, 0, try_cast(rate::VARCHAR AS DECIMAL(10,6)))::DECIMAL(10,6)
               AS unemployment_rate,
           NULL::TIMESTAMP AS created_at
    FROM given
), ods_unkeyed AS (
    FROM ods_rates
), faults AS (
    SELECT count(*) AS source_rows, count(*) FILTER (NOT keyed) AS null_keys,
           count(*) FILTER (keyed AND copies > 1) AS repeated_keys,
           count(*) FILTER (length(entity) > 255 OR length(code) > 10) AS long_texts,
           count(*) FILTER (
               (try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day) OR length(day) <> 10
               OR year NOT BETWEEN -2147483648 AND 2147483647 OR abs(rate) >= 9999.9999995
           ) AS bad_values
    FROM (
        SELECT *, load_date::VARCHAR AS day,
               load_date IS NOT NULL AND entity IS NOT NULL AND year IS NOT NULL AS keyed,
               count(*) OVER (PARTITION BY load_date, entity, year) AS copies
        FROM given
    )
)
SELECT *, IF(status = 'published', source_rows, 0) AS fact_rows,
       IF(status = 'published', (SELECT count(*) FROM {{current_rates}}), 0) AS mart_rows,
       IF(
           status = 'published',
           (SELECT count(*) FROM {{top_latest_year}}) + (SELECT count(*) FROM {{top_entity_trends}})
               + (SELECT count(*) FROM {{category_by_year}}),
           0
       ) AS summary_rows
FROM (
    SELECT CASE WHEN null_keys + repeated_keys + long_texts + bad_values > 0 THEN 'refused'
                WHEN EXISTS {{mart_overflow_check}} THEN 'mart_overflow'
                ELSE 'published'
           END AS status, *
    FROM faults
)
