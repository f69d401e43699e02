-- The mart after the runs in "seen": each key has its last run's values and its first run's code.
SELECT * REPLACE (first_value(code) OVER (versions ORDER BY run) AS code),
       min(run) OVER versions AS first_run
FROM {{mart_rows_per_run}}
WINDOW versions AS (PARTITION BY entity, year, source_load_date)
QUALIFY run = max(run) OVER versions
