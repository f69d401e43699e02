SELECT 'top' AS summary, entity AS label, year, unemployment_rate AS rate, 1::BIGINT AS entity_count
FROM {{top_latest_year}}
UNION ALL
SELECT 'trends', entity, year, unemployment_rate, 1 FROM {{top_entity_trends}}
UNION ALL
SELECT 'category', unemployment_category, year, avg_rate::DECIMAL(10,6), country_count
FROM {{category_by_year}}
