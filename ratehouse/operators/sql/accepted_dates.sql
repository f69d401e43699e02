-- The load dates of "landed" that break no rule and repeat no key.
SELECT load_date FROM landed
WHERE try_cast(load_date AS DATE)::VARCHAR = load_date AND length(load_date) = 10
EXCEPT
SELECT load_date FROM {{checked_rows}}
GROUP BY load_date, entity, year
HAVING count(*) > 1 OR bool_or(broken)
