SELECT load_date, entity, code, year, rate
FROM raw_rates
WHERE code IN ('XAA', 'XAB', 'XAC', 'XAD', 'XAE', 'XAF', 'XAG', 'XAH', 'XAI', 'XAJ')
