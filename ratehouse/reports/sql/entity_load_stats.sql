SELECT entity, count(*) AS years_count, min(year) AS min_year, max(year) AS max_year,
       {{sum(unemployment_rate) | count(unemployment_rate) | 2}}::DECIMAL(10,2) AS avg_rate
FROM ods_rates
WHERE load_date = (SELECT max(load_date) FROM ods_rates)
GROUP BY entity
ORDER BY entity
