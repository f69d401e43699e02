SELECT load_date, count(*) AS total_rows, count(DISTINCT entity) AS countries,
       min(year) AS min_year, max(year) AS max_year,
       {{sum(usable) | count(usable) | 2}}::DECIMAL(10,2) AS avg_unemployment
FROM {{usable_raw_rates}}
GROUP BY load_date
