-- Each entity's pairs of current rates in consecutive calendar years.
WITH banded AS (SELECT *, {{rate_band}} AS band FROM {{current_rates}})
SELECT b.entity, b.year, b.unemployment_rate,
       (b.unemployment_rate - a.unemployment_rate)::DECIMAL(11,6) AS rate_change,
       a.band AS from_category, b.band AS to_category
FROM banded a JOIN banded b ON a.entity = b.entity AND a.year::BIGINT + 1 = b.year
