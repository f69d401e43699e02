WITH seen AS (
    SELECT *
    FROM (SELECT DISTINCT load_date AS run FROM ods_rates) JOIN ods_rates ON load_date <= run
)
SELECT * EXCLUDE (run, first_run), run AS last_run_date FROM {{upserted_mart}}
