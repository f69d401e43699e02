SELECT band AS unemployment_category, year, count(*) AS country_count,
       {{sum(rate) | count(*) | 2}}::DECIMAL(10,2) AS avg_rate,
       min(rate) AS min_rate, max(rate) AS max_rate
FROM (SELECT year, unemployment_rate AS rate, {{rate_band}} AS band FROM {{current_rates}})
GROUP BY band, year
ORDER BY year DESC, max_rate DESC
