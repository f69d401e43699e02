-- One current rate per area and year, with the number of names that had one.
SELECT *, count(*) OVER same AS rivals
FROM {{current_rates}} JOIN {{area_names}} USING (entity)
WINDOW same AS (PARTITION BY area, year)
QUALIFY 1 = row_number() OVER (same ORDER BY source_load_date DESC, entity)
