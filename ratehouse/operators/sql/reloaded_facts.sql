-- ods_rates after the accepted dates of "landed" were replaced.
SELECT load_date, entity, code, year, unemployment_rate
FROM ods_rates
WHERE load_date::VARCHAR NOT IN {{accepted_dates}}
UNION ALL
SELECT * FROM {{accepted_rows}}
