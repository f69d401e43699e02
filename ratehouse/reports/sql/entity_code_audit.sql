SELECT entity, coalesce(string_agg(DISTINCT code, '|' ORDER BY code), '') AS codes,
       count(DISTINCT code)::INT AS code_count,
       (count(DISTINCT code) FILTER (country IS NULL))::INT AS unlisted_count,
       count(*) - count(code) AS null_code_rows
FROM ods_rates LEFT JOIN countries USING (code)
GROUP BY entity
HAVING code_count > 1 OR unlisted_count > 0 OR null_code_rows > 0
