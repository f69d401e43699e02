WITH paths AS (
    SELECT entity, list((unemployment_rate * 1000000)::DOUBLE ORDER BY year) AS path
    FROM (SELECT * FROM {{current_rates}} QUALIFY year >= max(year::BIGINT) OVER () - 10)
    GROUP BY entity
    HAVING count(*) = 11
), pairs AS (
    SELECT a.entity, b.entity AS peer, list_distance(a.path, b.path) / 1000000 AS distance
    FROM paths a JOIN paths b ON a.entity <> b.entity
)
SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY distance, peer))::INT AS place,
       peer, distance
FROM pairs
QUALIFY place <= 5
