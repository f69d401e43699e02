WITH known AS (
    SELECT DISTINCT entity, year::BIGINT AS year FROM ods_rates WHERE unemployment_rate IS NOT NULL
), holes AS (
    SELECT entity, lag(year) OVER (PARTITION BY entity ORDER BY year) + 1 AS low, year - 1 AS high
    FROM known
    QUALIFY low <= high
)
SELECT holes.entity, low::INT AS gap_start, high::INT AS gap_end,
       (high - low + 1)::INT AS missing_years, count(DISTINCT year)::INT AS null_years
FROM holes LEFT JOIN ods_rates ON ods_rates.entity = holes.entity AND year BETWEEN low AND high
GROUP BY holes.entity, low, high
