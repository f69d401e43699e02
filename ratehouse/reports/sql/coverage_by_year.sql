WITH firsts AS (
    SELECT year, min(load_date) AS known_from
    FROM ods_rates WHERE unemployment_rate IS NOT NULL GROUP BY entity, year
), cells AS (
    SELECT load_date, year, count(*) AS delivered, count(unemployment_rate) AS with_rate
    FROM ods_rates GROUP BY load_date, year
)
SELECT load_date, year, delivered, with_rate,
       count(*) FILTER (known_from = load_date) AS first_known,
       count(*) FILTER (known_from <= load_date) AS known_so_far,
       known_so_far - with_rate AS carried_over
FROM cells LEFT JOIN firsts USING (year)
GROUP BY load_date, year, delivered, with_rate
