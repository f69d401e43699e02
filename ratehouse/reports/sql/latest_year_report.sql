WITH newest AS (
    SELECT entity, year, round(usable::DECIMAL(12,6), 2)::DECIMAL(10,2) AS unemployment_rate
    FROM {{usable_raw_rates}}
    WHERE load_date = (SELECT max(load_date) FROM raw_rates)
    QUALIFY year = max(year) OVER ()
)
SELECT row_number() OVER (ORDER BY unemployment_rate DESC NULLS LAST, entity NULLS LAST)
           AS report_line, *
FROM newest
