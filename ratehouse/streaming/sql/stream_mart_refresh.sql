SELECT entity, year, unemployment_rate, source_load_date, trend_direction, rank_by_year,
       diff_from_global_avg
FROM {{build_mart}}
