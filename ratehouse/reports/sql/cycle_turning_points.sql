WITH known AS {{current_rates}}, turns AS (
    SELECT a.entity, a.year,
           CASE WHEN bool_and(a.unemployment_rate > b.unemployment_rate) THEN 'peak'
                WHEN bool_and(a.unemployment_rate < b.unemployment_rate) THEN 'trough'
           END AS turn_type,
           a.unemployment_rate
    FROM known a JOIN known b ON a.entity = b.entity AND abs(a.year::BIGINT - b.year) IN (1, 2)
    GROUP BY a.entity, a.year, a.unemployment_rate
    HAVING count(*) = 4 AND turn_type IS NOT NULL
)
SELECT *, year - lag(year) OVER (PARTITION BY entity, turn_type ORDER BY year) AS years_since_last
FROM turns
