SELECT *,
       IF(
           dense_rank() OVER (ORDER BY load_date DESC) <= 3
           OR load_date = max(load_date) FILTER (unemployment_rate IS NOT NULL)
                          OVER (PARTITION BY entity, year),
           'fact', 'archive'
       ) AS place
FROM ods_rates
