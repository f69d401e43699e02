SELECT 'fact' AS object_name, 'ods' AS layer, 6 AS column_count, count(*) AS row_count
FROM ods_rates
UNION ALL SELECT 'mart', 'dm', 17, count(*) FROM {{current_rates}}
UNION ALL SELECT 'top', 'dm', 7, count(*) FROM {{top_latest_year}}
UNION ALL SELECT 'trends', 'dm', 7, count(*) FROM {{top_entity_trends}}
UNION ALL SELECT 'category', 'dm', 6, count(*) FROM {{category_by_year}}
