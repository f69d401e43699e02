WITH landed AS (SELECT * FROM raw_rates), flags AS (
    SELECT load_date, year, date_invalid, entity_null, entity_length, code_length, year_range,
           rate_range
    FROM (SELECT DISTINCT load_date FROM raw_rates) LEFT JOIN {{checked_rows}} USING (load_date)
)
SELECT load_date, rule_name, count(year) AS checked_rows, count(*) FILTER (bad) AS bad_rows
FROM flags UNPIVOT INCLUDE NULLS (bad FOR rule_name IN (COLUMNS(* EXCLUDE (load_date, year))))
GROUP BY load_date, rule_name
