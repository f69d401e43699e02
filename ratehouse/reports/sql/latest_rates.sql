SELECT known.*,
       CASE WHEN newest.entity IS NULL THEN 'absent'
            WHEN newest.unemployment_rate IS NULL THEN 'nulled'
            ELSE 'fresh'
       END AS freshness
FROM {{current_rates}} known
LEFT JOIN (SELECT * FROM ods_rates QUALIFY load_date = max(load_date) OVER ()) newest
    ON newest.entity = known.entity AND newest.year = known.year
