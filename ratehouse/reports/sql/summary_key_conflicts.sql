WITH versions AS (
    SELECT *, count(*) OVER same_key AS copies,
           IF(load_date = max(load_date) OVER same_key, unemployment_rate, NULL) AS latest
    FROM ods_rates
    WHERE unemployment_rate IS NOT NULL
    WINDOW same_key AS (PARTITION BY entity, year)
)
SELECT year, count(*) AS mart_rows, count(DISTINCT entity) AS entity_count,
       count(DISTINCT entity) FILTER (copies > 1) AS conflicting_entities,
       max(copies) AS max_versions,
       {{sum(unemployment_rate) | count(*) | 4}}::DECIMAL(10,4) AS avg_all_versions,
       {{sum(latest) | count(latest) | 4}}::DECIMAL(10,4) AS avg_current
FROM versions
GROUP BY year
