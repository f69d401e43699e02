WITH ranked AS (
    SELECT year, count(*) OVER (PARTITION BY year) AS size,
           rank() OVER was AS first_before, count(*) OVER was AS last_before,
           rank() OVER now AS first_now, count(*) OVER now AS last_now
    FROM {{yearly_moves}}
    WINDOW was AS (PARTITION BY year ORDER BY unemployment_rate - rate_change DESC),
           now AS (PARTITION BY year ORDER BY unemployment_rate DESC)
)
SELECT year, count(*) AS entity_count,
       nullif(corr(first_before + last_before, first_now + last_now), 'NaN') AS rank_correlation,
       count(*) FILTER (first_before <= ceil(size / 10)) AS in_worst_tenth,
       count(*) FILTER (greatest(first_before, first_now) <= ceil(size / 10))
           AS still_in_worst_tenth
FROM ranked
GROUP BY year
