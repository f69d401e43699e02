WITH years AS (
    SELECT year, count(*) AS size, sum(unemployment_rate) AS total
    FROM {{current_rates}} GROUP BY year
), matched AS (
    SELECT year, count(*) AS pairs, sum(rate_change) AS moved FROM {{yearly_moves}} GROUP BY year
)
SELECT b.year, b.size AS entity_count, {{b.total | b.size | 4}}::DECIMAL(10,4) AS avg_rate,
       {{b.total * a.size - a.total * b.size | a.size * b.size | 4}}::DECIMAL(10,4) AS avg_change,
       coalesce(pairs, 0) AS matched_count, {{moved | pairs | 4}}::DECIMAL(10,4) AS matched_change
FROM years b
LEFT JOIN years a ON a.year::BIGINT + 1 = b.year
LEFT JOIN matched ON matched.year = b.year
