WITH last_sound AS (
    SELECT load_date, max(delivery_no) AS delivery_no FROM {{sound_deliveries}} GROUP BY load_date
), landed AS (
    SELECT load_date::VARCHAR AS load_date, entity, code, year, rate
    FROM raw_deliveries SEMI JOIN last_sound USING (load_date, delivery_no)
)
SELECT * FROM {{reloaded_facts}}
