WITH delivered AS (
    SELECT try_cast(load_date AS DATE) AS load_date, entity, year, count(*) AS copies,
           IF(copies = 1, min(code), NULL) AS new_code,
           IF(copies = 1, min(usable), NULL) AS new_rate
    FROM {{usable_raw_rates}} raw
    WHERE entity IS NOT NULL AND year IS NOT NULL
      AND raw.load_date IN (SELECT load_date::VARCHAR FROM ods_rates)
    GROUP BY raw.load_date, entity, year
), stored AS (
    SELECT load_date, entity, year::BIGINT AS year, true AS present,
           code AS old_code, unemployment_rate AS old_rate
    FROM ods_rates
    WHERE load_date::VARCHAR IN (SELECT load_date FROM raw_rates)
)
SELECT load_date, entity, year,
       CASE WHEN copies > 1 THEN 'ambiguous'
            WHEN present IS NULL THEN 'added'
            WHEN copies IS NULL THEN 'removed'
            WHEN old_code IS DISTINCT FROM new_code OR old_rate IS DISTINCT FROM new_rate
                THEN 'changed'
       END AS change_type,
       old_code, new_code, old_rate, new_rate
FROM stored FULL JOIN delivered USING (load_date, entity, year)
WHERE change_type IS NOT NULL
