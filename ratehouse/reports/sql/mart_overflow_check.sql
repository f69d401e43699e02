WITH inputs AS (
    SELECT entity, year, unemployment_rate AS rate,
           lag(rate) OVER (PARTITION BY entity ORDER BY year) AS previous,
           sum(rate) OVER (PARTITION BY year) AS total, count(*) OVER (PARTITION BY year) AS size
    FROM {{latest_rates_unkeyed}}
), derived AS (
    SELECT entity, year,
           {{previous | 1 | 2}} AS prev_year_rate,
           {{rate - previous | 1 | 2}} AS year_over_year_change,
           {{total | size | 2}} AS global_avg_year,
           {{rate * size - total | size | 2}} AS diff_from_global_avg
    FROM inputs
)
SELECT entity, year, column_name, rounded::DECIMAL(10,2) AS bad_value
FROM derived UNPIVOT (rounded FOR column_name IN (COLUMNS(* EXCLUDE (entity, year))))
WHERE abs(rounded) >= 1000
