SELECT area, year, entity AS source_entity, code, unemployment_rate, source_load_date, name_count,
       (rank() OVER (PARTITION BY year ORDER BY unemployment_rate DESC))::INT AS rank_by_year,
       {{lower_rates | greatest(size - 1, 1) | 3}}::DECIMAL(5,3) AS percentile_by_year
FROM (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY unemployment_rate) - 1 AS lower_rates,
           count(*) OVER (PARTITION BY year) AS size
    FROM {{area_rates}}
)
