SELECT entity, code, year, unemployment_rate, load_date AS source_load_date,
       count(*) OVER (PARTITION BY entity, year, load_date) AS tied_rows
FROM ods_unkeyed
WHERE entity IS NOT NULL AND year IS NOT NULL AND unemployment_rate IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY entity, year
    ORDER BY load_date DESC NULLS FIRST, unemployment_rate DESC, code NULLS LAST
)
