SELECT load_date, entity, year, count(*) AS row_count, count(DISTINCT (code, rate)) AS variant_count
FROM raw_rates
WHERE entity IS NOT NULL AND year IS NOT NULL
GROUP BY load_date, entity, year
HAVING count(*) > 1
