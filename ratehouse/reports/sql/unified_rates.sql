SELECT area AS entity, year, unemployment_rate, source_load_date, rates.entity AS delivered_as,
       rivals AS name_count
FROM {{area_rates}} rates
