WITH landed AS (
    SELECT * FROM raw_rates
), faults AS (
    SELECT load_date,
           concat_ws(
               ', ',
               'entity_null: ' || nullif(count_if(entity_null), 0),
               'entity_length: ' || nullif(count_if(entity_length), 0),
               'code_length: ' || nullif(count_if(code_length), 0),
               'year_range: ' || nullif(count_if(year_range), 0),
               'rate_range: ' || nullif(count_if(rate_range), 0),
               'duplicate_key: ' || nullif(count_if(copies > 1), 0)
           ) AS faults
    FROM (
        SELECT *, count(entity) OVER (PARTITION BY load_date, entity, year) AS copies
        FROM {{checked_rows}}
    )
    GROUP BY load_date
), counted AS (
    SELECT load_date, count(*) AS source_rows, count(year) AS with_year,
           load_date IN {{accepted_dates}} AS accepted,
           try_cast(load_date AS DATE)::VARCHAR = load_date AND length(load_date) = 10 AS is_date
    FROM landed
    GROUP BY load_date
)
SELECT load_date, IF(accepted, 'loaded', 'refused') AS status, source_rows,
       source_rows - with_year AS null_year_rows, IF(accepted, with_year, 0) AS inserted_rows,
       concat_ws(', ', IF(is_date, NULL, 'date_invalid: ' || source_rows), nullif(faults, ''))
           AS reasons
FROM counted LEFT JOIN faults USING (load_date)
