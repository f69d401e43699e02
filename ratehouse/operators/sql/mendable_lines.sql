-- The lines that a landing with repairs takes.
WITH tried AS (
    SELECT *, len(fields) - len(names) AS surplus,
           regexp_extract_all(content || ',', '"(?:[^"]|"")*",|[^",][^,]*,|,') AS pieces,
           IF(surplus = 0, fields[rate_at], pieces[rate_at] || pieces[rate_at + 1][:-2]) AS given,
           CASE WHEN regexp_full_match(given, '[nN]/[aA]') THEN 'missing_rate'
                WHEN regexp_full_match(given, '-?[0-9]+(\.[0-9]+)?%') THEN 'percent_sign'
                WHEN regexp_full_match(given, '-?[0-9]+,[0-9]+') THEN 'decimal_comma'
                WHEN regexp_full_match(given, '(-?[0-9]+(\.[0-9]+)?)?') THEN 'none'
           END AS repair,
           fields[:rate_at] || fields[rate_at + 1 + surplus:] AS aligned
    FROM {{bound_lines}}
    WHERE usable AND surplus IN (0, 1)
), readable AS (
    SELECT file_id, line_no, load_date, nullif(aligned[entity_at], '') AS entity,
           nullif(aligned[code_at], '') AS code, try_cast(aligned[year_at] AS INT) AS year,
           try_cast(rtrim(replace(given, ',', '.'), '%') AS DOUBLE) AS rate, repair, line_text
    FROM tried
    WHERE repair IS NOT NULL AND regexp_full_match(aligned[year_at], '[0-9]{0,9}')
)
SELECT * FROM readable
QUALIFY repair = 'none' OR year IS NULL
     OR count(*) OVER (PARTITION BY load_date, entity, year) = 1
        AND length(entity) <= 255 AND coalesce(length(code), 0) <= 10
        AND coalesce(abs(rate), 0) < 9999.9999995
