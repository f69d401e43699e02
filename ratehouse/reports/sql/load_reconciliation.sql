SELECT load_date,
       count(*) FILTER (landed) AS source_rows,
       count(*) FILTER (year IS NULL) AS null_year_rows,
       count(*) FILTER (NOT landed) AS target_rows,
       source_rows - null_year_rows - target_rows AS missing_rows,
       CASE WHEN source_rows = 0 THEN 'no_source'
            WHEN missing_rows = 0 THEN 'match'
            WHEN target_rows = 0 THEN 'not_loaded'
            ELSE 'mismatch'
       END AS status
FROM (
    SELECT load_date, year, true AS landed FROM raw_rates
    UNION ALL
    SELECT load_date::VARCHAR, year, false FROM ods_rates
)
GROUP BY load_date
