WITH known AS {{current_rates}}, high AS (
    SELECT *, year - row_number() OVER (PARTITION BY entity ORDER BY year) AS spell
    FROM known WHERE unemployment_rate >= 12
)
SELECT entity, min(year) AS start_year, max(year) AS end_year, count(*)::INT AS spell_years,
       max(unemployment_rate) AS peak_rate,
       first(year ORDER BY unemployment_rate DESC, year) AS peak_year,
       max(year) = (SELECT max(year) FROM known) AS ongoing
FROM high
GROUP BY entity, spell
