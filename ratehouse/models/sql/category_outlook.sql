WITH RECURSIVE bands AS (
    SELECT unnest(['Very Low', 'Low', 'Moderate', 'High', 'Very High']) AS band
), moves AS (
    SELECT from_category, to_category, count(*) AS size FROM {{yearly_moves}} GROUP BY 1, 2
), chances AS (
    SELECT a.band AS origin, b.band AS target,
           coalesce(coalesce(size, 0) / sum(size) OVER (PARTITION BY a.band),
                    (a.band = b.band)::INT)
               AS chance
    FROM bands a CROSS JOIN bands b
    LEFT JOIN moves ON from_category = a.band AND to_category = b.band
), outlook AS (
    SELECT 0 AS years_ahead, band AS unemployment_category,
           count(entity)::DOUBLE AS expected_entities
    FROM bands
    LEFT JOIN (SELECT * FROM {{labelled_rates}} QUALIFY year = max(year) OVER ()) newest
        ON newest.unemployment_category = band
    GROUP BY band
    UNION ALL
    SELECT years_ahead + 1, target, sum(expected_entities * chance)
    FROM outlook JOIN chances ON origin = unemployment_category
    WHERE years_ahead < 10
    GROUP BY years_ahead, target
)
SELECT * FROM outlook
