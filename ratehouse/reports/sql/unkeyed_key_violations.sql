SELECT load_date, entity, year, count(*) AS row_count
FROM ods_unkeyed
GROUP BY load_date, entity, year
HAVING row_count > 1 OR load_date IS NULL OR entity IS NULL OR year IS NULL
