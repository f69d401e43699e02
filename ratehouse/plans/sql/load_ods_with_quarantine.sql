WITH landed AS (SELECT * FROM raw_rates), variants AS (
    SELECT DISTINCT try_cast(load_date AS DATE) AS load_date, entity, code,
           try_cast(year AS INT) AS year, unemployment_rate
    FROM {{checked_rows}}
    WHERE NOT broken
)
SELECT * FROM variants QUALIFY count(*) OVER (PARTITION BY load_date, entity, year) = 1
