WITH paired AS (
    SELECT entity, unemployment_rate::DOUBLE AS own,
           avg(unemployment_rate) OVER (PARTITION BY year) AS world
    FROM {{current_rates}}
)
SELECT entity, count(*)::INT AS years_count,
       CASE WHEN min(world) < max(world) THEN regr_slope(own, world) END AS sensitivity,
       CASE WHEN min(world) < max(world) AND min(own) < max(own) THEN corr(own, world) END
           AS correlation
FROM paired
GROUP BY entity
HAVING count(*) >= 5
