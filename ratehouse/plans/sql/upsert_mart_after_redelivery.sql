WITH landed AS (
    SELECT * FROM raw_rates WHERE load_date = (SELECT max(load_date)::VARCHAR FROM ods_rates)
), seen AS (
    SELECT 1 AS run, load_date, entity, code, year, unemployment_rate FROM ods_rates
    UNION ALL
    SELECT 2, * FROM {{reloaded_facts}}
)
SELECT * EXCLUDE (run, first_run),
       CASE WHEN first_run = 2 THEN 'inserted' WHEN run = 1 THEN 'untouched' ELSE 'updated' END
           AS merge_action
FROM {{upserted_mart}}
