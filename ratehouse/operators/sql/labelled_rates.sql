-- The current rates with band, trend and rank.
SELECT *, {{rate_band}} AS unemployment_category, {{trend_label}} AS trend_direction
FROM (
    SELECT *,
           unemployment_rate - lag(unemployment_rate) OVER series AS rate_change,
           (rank() OVER highest_first)::INT AS rank_by_year
    FROM {{current_rates}}
    WINDOW series AS (PARTITION BY entity ORDER BY year),
           highest_first AS (PARTITION BY year ORDER BY unemployment_rate DESC)
)
