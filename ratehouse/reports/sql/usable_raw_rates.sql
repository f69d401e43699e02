-- raw_rates with each rate as it would be stored; null if it cannot be.
SELECT *, IF(abs(rate) < 5e-7, 0, try_cast(rate::VARCHAR AS DECIMAL(10,6)))::DECIMAL(10,6) AS usable
FROM raw_rates
