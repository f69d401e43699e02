WITH aged AS (
    SELECT *, max(year) OVER () - year::BIGINT AS age FROM {{labelled_rates}}
), scored AS (
    -- Sixty times the mean of up to six rates, which is exact.
    SELECT *, sum(unemployment_rate) FILTER (age <= 5) OVER own
              * (60 // nullif(count(*) FILTER (age <= 5) OVER own, 0)) AS score
    FROM aged
    WINDOW own AS (PARTITION BY entity)
)
SELECT entity, code, year, unemployment_rate, trend_direction, rank_by_year, unemployment_category
FROM scored
WHERE score IS NOT NULL AND age <= 10
QUALIFY dense_rank() OVER (ORDER BY score DESC, entity) <= 15
ORDER BY entity, year
