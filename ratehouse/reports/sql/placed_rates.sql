-- The current rates with their country and region, which are Unknown where not listed.
SELECT entity, year, unemployment_rate, coalesce(countries.code, 'Unknown') AS code,
       coalesce(world_region, 'Unknown') AS region
FROM {{current_rates}} known LEFT JOIN countries ON countries.code = known.code
