SELECT delivery_no, count(*) AS rate_count, count(*) FILTER (step <> 0) AS revised_next,
       {{count(*) FILTER (step <> 0) | count(*) | 4}}::DECIMAL(5,4) AS revised_share,
       {{sum(abs(remaining)) | count(*) | 6}}::DECIMAL(11,6) AS mean_abs_error
FROM (
    SELECT (row_number() OVER (loads ORDER BY load_date))::INT AS delivery_no,
           lead(unemployment_rate) OVER (loads ORDER BY load_date) - unemployment_rate AS step,
           arg_max(unemployment_rate, load_date) OVER loads - unemployment_rate AS remaining
    FROM ods_rates
    WHERE unemployment_rate IS NOT NULL
    WINDOW loads AS (PARTITION BY entity, year)
)
WHERE step IS NOT NULL
GROUP BY delivery_no
