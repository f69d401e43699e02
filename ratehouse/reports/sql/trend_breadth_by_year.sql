WITH counted AS (
    SELECT year,
           count(*) FILTER (trend_direction = 'Improving') AS improving,
           count(*) FILTER (trend_direction = 'Worsening') AS worsening,
           count(*) FILTER (trend_direction = 'Stable') AS stable,
           count(*) FILTER (trend_direction = 'No previous data') AS no_previous
    FROM {{labelled_rates}}
    GROUP BY year
)
SELECT *, {{worsening | improving + worsening + stable | 4}}::DECIMAL(5,4) AS worsening_share
FROM counted
