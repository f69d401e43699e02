WITH loads AS (
    SELECT load_date AS as_of, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT load_date FROM ods_rates)
), lists AS (
    SELECT load_no, entity,
           (row_number() OVER (PARTITION BY load_no ORDER BY rate DESC, entity))::INT AS place
    FROM (
        SELECT load_no, entity, arg_max(unemployment_rate, load_date) AS rate
        FROM ods_rates JOIN loads ON load_date <= as_of
        WHERE unemployment_rate IS NOT NULL
        GROUP BY load_no, entity, year
        QUALIFY year = max(year) OVER (PARTITION BY load_no)
    )
    QUALIFY place <= 50
), earlier AS (
    SELECT * REPLACE (load_no + 1 AS load_no) FROM lists
)
SELECT as_of AS load_date, entity, change_type, place
FROM (
    SELECT *, 'entered' AS change_type FROM lists ANTI JOIN earlier USING (load_no, entity)
    UNION ALL
    SELECT *, 'left' FROM earlier ANTI JOIN lists USING (load_no, entity)
) JOIN loads USING (load_no)
WHERE load_no > 1
