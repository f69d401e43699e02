WITH gaps AS (
    SELECT entity, year AS last_year, unemployment_rate AS last_rate,
           lag(year) OVER series AS first_year, lag(unemployment_rate) OVER series AS first_rate
    FROM {{current_rates}}
    WINDOW series AS (PARTITION BY entity ORDER BY year)
    QUALIFY last_year::BIGINT - first_year <= 4
)
SELECT entity, year, unemployment_rate, false AS interpolated FROM {{current_rates}}
UNION ALL
SELECT entity, year,
       {{first_rate * (last_year - year) + last_rate * (year - first_year)
         | last_year - first_year | 6}}::DECIMAL(10,6),
       true
FROM (SELECT *, unnest(range(first_year + 1, last_year))::INT AS year FROM gaps)
