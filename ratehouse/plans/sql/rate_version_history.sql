WITH marked AS (
    SELECT *, unemployment_rate IS DISTINCT FROM lag(unemployment_rate) OVER loads
              OR code IS DISTINCT FROM lag(code) OVER loads AS starts
    FROM ods_rates
    WHERE unemployment_rate IS NOT NULL
    WINDOW loads AS (PARTITION BY entity, year ORDER BY load_date)
), numbered AS (
    SELECT *,
           (sum(starts::INT) OVER (PARTITION BY entity, year ORDER BY load_date))::INT AS version_no
    FROM marked
)
SELECT entity, year, version_no, code, unemployment_rate, min(load_date) AS valid_from,
       lead(min(load_date)) OVER (PARTITION BY entity, year ORDER BY version_no) AS valid_to,
       count(*) AS load_count
FROM numbered
GROUP BY entity, year, version_no, code, unemployment_rate
