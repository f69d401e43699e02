SELECT entity, code, year, unemployment_rate, rank_by_year, unemployment_category, trend_direction
FROM {{labelled_rates}}
QUALIFY year = max(year) OVER ()
ORDER BY rank_by_year, entity
LIMIT 50
