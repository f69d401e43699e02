WITH landed AS (SELECT * FROM raw_rates)
SELECT * FROM {{reloaded_facts}}
