SELECT load_date, entity, code, year, unemployment_rate, created_at,
       count(*) OVER copies AS source_rows
FROM ods_unkeyed
WHERE load_date IS NOT NULL AND entity IS NOT NULL AND year IS NOT NULL
WINDOW copies AS (PARTITION BY load_date, entity, year)
QUALIFY 1 = row_number() OVER (
    copies ORDER BY created_at DESC NULLS LAST, unemployment_rate DESC NULLS LAST, code NULLS LAST
)
