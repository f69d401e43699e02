-- The rows that each mart run produces. The caller defines "seen": the fact rows, with a column
-- "run" for the run that sees them.
SELECT run, entity, code, year, unemployment_rate,
       {{rate_band}} AS unemployment_category,
       round(unemployment_rate - rate_change, 2)::DECIMAL(5,2) AS prev_year_rate,
       round(rate_change, 2)::DECIMAL(5,2) AS year_over_year_change,
       {{trend_label}} AS trend_direction,
       {{total | size | 2}}::DECIMAL(5,2) AS global_avg_year,
       {{unemployment_rate * size - total | size | 2}}::DECIMAL(5,2) AS diff_from_global_avg,
       (size - at_or_below + 1)::INT AS rank_by_year,
       {{below | greatest(size - 1, 1) | 3}}::DECIMAL(5,3) AS percentile_by_year,
       load_date AS source_load_date
FROM (
    SELECT *,
           unemployment_rate - lag(unemployment_rate) OVER series AS rate_change,
           count(*) OVER peers AS size,
           sum(unemployment_rate) OVER peers AS total,
           count(*) OVER lowest_first AS at_or_below,
           rank() OVER lowest_first - 1 AS below
    FROM (
        SELECT * FROM seen WHERE unemployment_rate IS NOT NULL
        QUALIFY load_date = max(load_date) OVER (PARTITION BY run, entity, year)
    )
    WINDOW series AS (PARTITION BY run, entity ORDER BY year),
           peers AS (PARTITION BY run, year),
           lowest_first AS (PARTITION BY run, year ORDER BY unemployment_rate)
)
