WITH known AS {{current_rates}}, hits AS (
    SELECT base.entity, base.year + 1 AS crisis_year, base.unemployment_rate AS base_rate,
           max(hit.unemployment_rate) AS peak_rate,
           first(hit.year ORDER BY hit.unemployment_rate DESC, hit.year) AS peak_year
    FROM (SELECT * FROM known WHERE year IN (2007, 2019)) base
    JOIN known hit ON hit.entity = base.entity AND hit.year BETWEEN base.year + 1 AND base.year + 3
    GROUP BY base.entity, base.year, base.unemployment_rate
)
SELECT *, (peak_rate - base_rate)::DECIMAL(11,6) AS rise,
       (SELECT min(year) FROM known
        WHERE known.entity = hits.entity AND year > peak_year
          AND unemployment_rate <= base_rate AND peak_rate > base_rate) AS recovery_year
FROM hits
