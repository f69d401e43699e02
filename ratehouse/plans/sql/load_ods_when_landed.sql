WITH ready AS (
    SELECT load_date::VARCHAR AS load_date FROM landing_runs
    QUALIFY run_id = max(run_id) OVER (PARTITION BY load_date) AND outcome = 'success'
), landed AS (
    SELECT * FROM raw_rates SEMI JOIN ready USING (load_date)
), stored AS (
    SELECT load_date::VARCHAR AS load_date, count(*) AS table_rows
    FROM {{reloaded_facts}} GROUP BY 1
)
SELECT load_date,
       CASE WHEN load_date NOT IN (SELECT load_date FROM ready) THEN 'waiting'
            WHEN load_date IN {{accepted_dates}} THEN 'loaded'
            ELSE 'refused'
       END AS status,
       source_rows, coalesce(table_rows, 0) AS table_rows
FROM (SELECT load_date, count(*) AS source_rows FROM raw_rates GROUP BY 1)
LEFT JOIN stored USING (load_date)
