-- The rows that the accepted dates of "landed" put into the fact table.
SELECT try_cast(load_date AS DATE) AS load_date, entity, code, try_cast(year AS INT) AS year,
       unemployment_rate
FROM {{checked_rows}} SEMI JOIN {{accepted_dates}} USING (load_date)
