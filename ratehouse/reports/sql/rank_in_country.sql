WITH placed AS (
    SELECT *, count(*) OVER country AS entity_count, sum(unemployment_rate) OVER country AS total,
           (rank() OVER (country ORDER BY unemployment_rate DESC))::INT AS rank_in_country
    FROM {{current_rates}}
    WHERE code IS NOT NULL
    WINDOW country AS (PARTITION BY code, year)
)
SELECT entity, year, code, unemployment_rate, entity_count, rank_in_country,
       {{unemployment_rate * entity_count - total | entity_count | 2}}::DECIMAL(10,2)
           AS diff_from_country_avg
FROM placed
