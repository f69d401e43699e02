SELECT load_date, entity, year, unemployment_rate,
       lag(unemployment_rate) OVER loads AS rate_before,
       lead(unemployment_rate) OVER loads AS rate_after,
       lead(load_date) OVER loads AS corrected_on
FROM ods_rates
WHERE unemployment_rate IS NOT NULL
WINDOW loads AS (PARTITION BY entity, year ORDER BY load_date)
QUALIFY rate_before > 0 AND rate_after > 0 AND (
    unemployment_rate >= 4 * rate_before AND unemployment_rate >= 4 * rate_after
    OR 4 * unemployment_rate <= rate_before AND 4 * unemployment_rate <= rate_after
)
