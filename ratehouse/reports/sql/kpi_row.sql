SELECT year, {{sum(unemployment_rate) | count(*) | 2}}::DECIMAL(10,2) AS avg_rate,
       count(*) AS entity_count,
       first(entity ORDER BY unemployment_rate DESC, entity) AS worst_entity,
       max(unemployment_rate) AS worst_rate
FROM {{current_rates}}
GROUP BY year
ORDER BY year DESC
LIMIT 1
