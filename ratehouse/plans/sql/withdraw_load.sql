SELECT entity, year, unemployment_rate AS withdrawn_rate,
       lag(unemployment_rate) OVER loads AS restored_rate,
       lag(load_date) OVER loads AS restored_load_date
FROM ods_rates
WHERE unemployment_rate IS NOT NULL
WINDOW loads AS (PARTITION BY entity, year ORDER BY load_date)
QUALIFY load_date = (SELECT max(load_date) FROM ods_rates)
