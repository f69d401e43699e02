-- What upsert_mart returns, less record_id, whose values are free.
WITH seen AS (
    SELECT DATE '2025-08-01' AS run, * FROM ods_rates
    WHERE load_date < (SELECT max(load_date) FROM ods_rates)
    UNION ALL
    SELECT DATE '2025-09-01', * FROM ods_rates
)
SELECT * EXCLUDE (run, first_run), run AS dm_refresh_date FROM {{upserted_mart}}
