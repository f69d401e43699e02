WITH seen AS (SELECT 1 AS run, * FROM ods_rates)
SELECT * EXCLUDE (run) FROM {{mart_rows_per_run}}
