WITH known AS {{current_rates}}, calendar AS (
    SELECT entity, unnest(generate_series(min(year), max(year)))::INT AS year
    FROM known GROUP BY entity
)
SELECT entity, min(year) AS first_year, max(year) AS last_year,
       count(unemployment_rate)::INT AS known_years, list(unemployment_rate ORDER BY year) AS rates
FROM calendar LEFT JOIN known USING (entity, year)
GROUP BY entity
