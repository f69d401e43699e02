SELECT year,
       count(*) FILTER (band = 'Very Low') AS very_low,
       count(*) FILTER (band = 'Low') AS low,
       count(*) FILTER (band = 'Moderate') AS moderate,
       count(*) FILTER (band = 'High') AS high,
       count(*) FILTER (band = 'Very High') AS very_high,
       count(*) AS entity_count
FROM (SELECT year, {{rate_band}} AS band FROM {{current_rates}})
GROUP BY year
