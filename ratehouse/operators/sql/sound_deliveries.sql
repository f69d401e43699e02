-- The deliveries of raw_deliveries that break no rule and repeat no key.
WITH landed AS (
    SELECT * REPLACE (load_date::VARCHAR AS load_date) FROM raw_deliveries
)
SELECT load_date, delivery_no FROM raw_deliveries
EXCEPT
SELECT load_date::DATE, delivery_no FROM {{checked_rows}}
GROUP BY load_date, delivery_no, entity, year
HAVING count(*) > 1 OR bool_or(broken)
