WITH seen AS (
    SELECT entity, load_date AS last_seen_on, count(unemployment_rate) AS rates_left,
           lead(load_date) OVER (PARTITION BY entity ORDER BY load_date) AS back_on
    FROM ods_rates
    GROUP BY entity, load_date
)
SELECT entity, last_seen_on, back_on, count(*) AS missed_loads, rates_left
FROM seen
JOIN (SELECT DISTINCT load_date FROM ods_rates)
    ON load_date > last_seen_on AND load_date < coalesce(back_on, 'infinity')
GROUP BY ALL
