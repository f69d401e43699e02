WITH per_key AS (
    SELECT year,
           arg_max(unemployment_rate, load_date) - arg_min(unemployment_rate, load_date)
               AS revision,
           arg_max(band, load_date) <> arg_min(band, load_date) AS moved
    FROM (SELECT *, {{rate_band}} AS band FROM ods_rates WHERE unemployment_rate IS NOT NULL)
    GROUP BY entity, year
)
SELECT year, count(*) AS entity_count, count(*) FILTER (revision <> 0) AS revised_count,
       count(*) FILTER (moved) AS band_changes,
       {{sum(revision) | count(*) | 6}}::DECIMAL(11,6) AS mean_revision,
       {{sum(abs(revision)) | count(*) | 6}}::DECIMAL(11,6) AS mean_abs_revision,
       max(abs(revision))::DECIMAL(11,6) AS max_abs_revision
FROM per_key
GROUP BY year
