-- A run in between adds keys of its own date, which keep their code, or brings back keys of dates
-- that a later run may replace. So every run counts.
WITH landed AS MATERIALIZED (
    SELECT * REPLACE (load_date::VARCHAR AS load_date) FROM {{land_raw_csv}}
), replaced AS (
    SELECT load_date::DATE AS load_date FROM {{accepted_dates}}
), runs AS (
    SELECT DATE '-infinity' AS run UNION ALL SELECT load_date FROM replaced
), seen AS (
    SELECT run, load_date, entity, code, year, unemployment_rate
    FROM runs, ods_rates
    WHERE load_date > run OR load_date NOT IN (SELECT load_date FROM replaced)
    UNION ALL
    SELECT * FROM runs JOIN {{accepted_rows}} ON load_date <= run
)
SELECT * EXCLUDE (run, first_run) FROM {{upserted_mart}} WHERE run = (SELECT max(run) FROM runs)
