WITH known AS {{current_rates}}, lines AS (
    SELECT entity, count(*)::INT AS years_count, regr_slope(unemployment_rate, year) AS slope,
           regr_intercept(unemployment_rate, year) AS intercept
    FROM known GROUP BY entity HAVING count(*) >= 3
)
SELECT entity, years_count, slope, intercept + slope * max(year) AS fitted_last,
       sqrt(sum((unemployment_rate - intercept - slope * year) ** 2) / (years_count - 2))
           AS residual_sd
FROM lines JOIN known USING (entity)
GROUP BY entity, years_count, slope, intercept
