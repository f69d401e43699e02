SELECT *
FROM {{current_rates}}
JOIN (
    SELECT entity, year, count(unemployment_rate) AS version_count
    FROM ods_rates GROUP BY entity, year
) USING (entity, year)
