WITH entities AS (
    SELECT last(code ORDER BY year) AS code, avg(unemployment_rate) AS mean_rate,
           stddev_samp(unemployment_rate) AS volatility
    FROM {{current_rates}}
    GROUP BY entity
    HAVING count(*) >= 5
)
SELECT coalesce(world_region, 'Unknown') AS world_region, coalesce(economy, 'Unknown') AS economy,
       count(*) AS entity_count, avg(mean_rate) AS avg_level, avg(volatility) AS avg_volatility,
       median(volatility) AS median_volatility
FROM entities LEFT JOIN countries USING (code)
GROUP BY 1, 2
