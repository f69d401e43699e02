-- At eight places, the mean of two rates and the mean of two distances from it are both exact.
WITH centred AS (
    SELECT *, median(unemployment_rate::DECIMAL(13,8)) OVER own AS median_rate,
           abs(unemployment_rate - median_rate) AS distance, count(*) OVER own AS size
    FROM {{current_rates}}
    WINDOW own AS (PARTITION BY entity)
), spread AS (
    SELECT *, (median(distance) OVER (PARTITION BY entity))::DECIMAL(13,8) AS mad FROM centred
)
SELECT entity, year, unemployment_rate, median_rate, mad,
       CASE WHEN unemployment_rate NOT BETWEEN 0 AND 100 THEN 'out_of_range'
            WHEN size >= 5 AND mad > 0 AND distance > 10 * mad THEN 'far_from_median'
       END AS reason
FROM spread
WHERE reason IS NOT NULL
