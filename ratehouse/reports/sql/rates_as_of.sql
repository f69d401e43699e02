WITH known AS (
    SELECT entity, year, unemployment_rate AS rate_then, load_date AS load_date_then
    FROM ods_rates
    WHERE unemployment_rate IS NOT NULL AND created_at <= TIMESTAMP '2025-04-15 00:00:00'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY entity, year)
)
SELECT known.*, unemployment_rate AS rate_now, source_load_date AS load_date_now,
       (unemployment_rate - rate_then)::DECIMAL(11,6) AS revision
FROM known JOIN {{current_rates}} USING (entity, year)
