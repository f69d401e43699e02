SELECT 'ods_rates' AS history, * FROM (
    WITH given AS (SELECT *, unemployment_rate::DOUBLE AS rate FROM ods_rates)
    FROM {{history_outcome}}
)
UNION ALL
SELECT 'ods_unkeyed', * FROM (
    WITH given AS (SELECT *, unemployment_rate::DOUBLE AS rate FROM ods_unkeyed)
    FROM {{history_outcome}}
)
UNION ALL
SELECT 'raw_rates', * FROM (WITH given AS (FROM raw_rates) FROM {{history_outcome}})
