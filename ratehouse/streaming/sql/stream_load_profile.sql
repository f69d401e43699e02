SELECT load_date, count(*) AS total_rows, count(*) - count(unemployment_rate) AS null_rates,
       count(DISTINCT entity) AS countries, min(year) AS min_year, max(year) AS max_year,
       {{sum(unemployment_rate) | count(unemployment_rate) | 2}}::DECIMAL(10,2) AS avg_unemployment
FROM ods_rates
GROUP BY load_date
