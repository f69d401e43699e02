SELECT entity, year, load_date, lag(load_date) OVER loads AS previous_load_date,
       lag(unemployment_rate) OVER loads AS old_rate, unemployment_rate AS new_rate,
       lag(band) OVER loads AS old_category, band AS new_category
FROM (SELECT *, {{rate_band}} AS band FROM ods_rates WHERE unemployment_rate IS NOT NULL)
WINDOW loads AS (PARTITION BY entity, year ORDER BY load_date)
QUALIFY old_category <> new_category
