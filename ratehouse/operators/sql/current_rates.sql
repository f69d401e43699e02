-- Per entity and year of ods_rates, the latest row that has a rate.
SELECT entity, code, year, unemployment_rate, load_date AS source_load_date
FROM ods_rates
WHERE unemployment_rate IS NOT NULL
QUALIFY load_date = max(load_date) OVER (PARTITION BY entity, year)
