WITH steps AS (
    SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS previous_load_date
    FROM (SELECT DISTINCT load_date FROM ods_rates)
    QUALIFY previous_load_date IS NOT NULL
), later AS (
    SELECT steps.*, entity, year, unemployment_rate AS new_rate, true AS in_later
    FROM steps JOIN ods_rates USING (load_date)
), earlier AS (
    SELECT steps.*, entity, year, unemployment_rate AS old_rate, true AS in_earlier
    FROM steps JOIN ods_rates ON ods_rates.load_date = previous_load_date
)
SELECT load_date, previous_load_date,
       count(*) FILTER (in_earlier IS NULL) AS added,
       count(*) FILTER (in_later IS NULL) AS dropped,
       count(*) FILTER (new_rate <> old_rate) AS revised,
       count(*) FILTER (in_later AND new_rate IS NULL AND old_rate IS NOT NULL) AS nulled,
       count(*) FILTER (in_earlier AND old_rate IS NULL AND new_rate IS NOT NULL) AS filled,
       count(*) FILTER (in_earlier AND in_later AND new_rate IS NOT DISTINCT FROM old_rate)
           AS unchanged
FROM later FULL JOIN earlier USING (load_date, previous_load_date, entity, year)
GROUP BY 1, 2
