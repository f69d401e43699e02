WITH years AS (
    SELECT code, year, count(*) AS size, sum(unemployment_rate) AS total
    FROM {{placed_rates}} GROUP BY code, year
), decades AS (
    SELECT code, floor(year / 10)::BIGINT * 10 AS decade, sum(size) AS size, sum(total) AS total,
           first(year ORDER BY (total * 1000000)::HUGEINT * 10000000000 // size DESC, year)
               AS worst_year
    FROM years GROUP BY 1, 2
)
SELECT b.code, b.decade, b.size::BIGINT AS rate_count,
       {{b.total | b.size | 4}}::DECIMAL(10,4) AS avg_rate,
       {{b.total * a.size - a.total * b.size | a.size * b.size | 4}}::DECIMAL(10,4) AS avg_change,
       b.worst_year
FROM decades b LEFT JOIN decades a ON a.code = b.code AND a.decade + 10 = b.decade
