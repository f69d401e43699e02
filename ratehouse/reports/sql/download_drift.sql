WITH pairs AS (
    SELECT text, try_cast(text AS DATE) AS load_date, max(baseline_date) AS baseline_date
    FROM (SELECT DISTINCT load_date AS text FROM raw_rates)
    JOIN (SELECT DISTINCT load_date AS baseline_date FROM ods_rates)
        ON baseline_date < try_cast(text AS DATE)
    WHERE try_cast(text AS DATE)::VARCHAR = text AND length(text) = 10
    GROUP BY text
), delivered AS (
    SELECT load_date AS text, entity, year, count(*) AS copies,
           IF(copies = 1, min(usable), NULL) AS new_rate
    FROM {{usable_raw_rates}}
    WHERE entity IS NOT NULL AND year IS NOT NULL
    GROUP BY load_date, entity, year
), expected AS (
    SELECT text, entity, year, true AS present, unemployment_rate AS old_rate
    FROM ods_rates JOIN pairs ON ods_rates.load_date = baseline_date
)
SELECT *, coalesce(missing_share > 0.1 OR rescaled_share > 0.1, false) AS suspect,
       nullif(concat_ws(
           ', ', IF(missing_share > 0.1, 'cut short', NULL),
           IF(rescaled_share > 0.1, 'rescaled', NULL)
       ), '') AS reason
FROM (
    SELECT load_date, baseline_date, count(present) AS expected_keys,
           count(*) - count(copies) AS missing_keys, count(*) - count(present) AS new_keys,
           count(*) FILTER (new_rate <> old_rate) AS revised_keys,
           {{count(*) - count(copies) | count(present) | 4}}::DECIMAL(5,4) AS missing_share,
           {{sum(abs(new_rate - old_rate)) | count(new_rate - old_rate) | 6}}::DECIMAL(11,6)
               AS mean_abs_revision,
           {{count(*) FILTER (abs(new_rate) > 2 * abs(old_rate)
                              OR abs(old_rate) > 2 * abs(new_rate))
             | count(new_rate - old_rate) | 4}}::DECIMAL(5,4) AS rescaled_share
    FROM expected FULL JOIN delivered USING (text, entity, year) JOIN pairs USING (text)
    GROUP BY load_date, baseline_date
)
