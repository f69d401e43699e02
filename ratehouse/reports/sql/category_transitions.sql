WITH counted AS (
    SELECT year, from_category, to_category, count(*) AS entity_count,
           sum(count(*)) OVER (PARTITION BY year, from_category) AS leaving
    FROM {{yearly_moves}}
    GROUP BY year, from_category, to_category
)
SELECT * EXCLUDE (leaving), {{entity_count | leaving | 4}}::DECIMAL(5,4) AS share FROM counted
