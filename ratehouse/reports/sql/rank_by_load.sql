WITH ranked AS (
    SELECT *, (rank() OVER (peers ORDER BY unemployment_rate DESC))::INT AS rank_by_year,
           rank() OVER (peers ORDER BY unemployment_rate) - 1 AS below,
           count(*) OVER peers AS size
    FROM ods_rates
    WHERE unemployment_rate IS NOT NULL
    WINDOW peers AS (PARTITION BY load_date, year)
)
SELECT load_date, entity, year, unemployment_rate, rank_by_year,
       {{below | greatest(size - 1, 1) | 3}}::DECIMAL(5,3) AS percentile_by_year,
       rank_by_year - lag(rank_by_year) OVER (PARTITION BY entity, year ORDER BY load_date)
           AS rank_change
FROM ranked
