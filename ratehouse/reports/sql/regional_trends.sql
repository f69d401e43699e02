WITH placed AS (
    SELECT year, unemployment_rate, unnest(['country', 'region', 'world']) AS area_level,
           coalesce(unnest([countries.code, world_region, 'World']), 'Unknown') AS area
    FROM {{current_rates}} known LEFT JOIN countries ON countries.code = known.code
), areas AS (
    SELECT area_level, area, year, count(*) AS size, sum(unemployment_rate) AS total
    FROM placed GROUP BY area_level, area, year
)
SELECT a.area_level, a.area, a.year, a.size AS entity_count,
       {{a.total | a.size | 4}}::DECIMAL(10,4) AS avg_rate,
       {{a.total * w.size - w.total * a.size | a.size * w.size | 4}}::DECIMAL(10,4)
           AS diff_from_world
FROM areas a JOIN areas w ON w.year = a.year AND w.area_level = 'world'
