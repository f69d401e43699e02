SELECT year, count(*) AS entity_count, var_pop(rate) AS variance,
       var_pop(region_mean) AS between_regions,
       avg((country_mean - region_mean) ** 2) AS between_countries,
       avg((rate - country_mean) ** 2) AS within_countries
FROM (
    SELECT year, unemployment_rate::DOUBLE AS rate,
           avg(rate) OVER (PARTITION BY year, region) AS region_mean,
           avg(rate) OVER (PARTITION BY year, region, code) AS country_mean
    FROM {{placed_rates}}
)
GROUP BY year
