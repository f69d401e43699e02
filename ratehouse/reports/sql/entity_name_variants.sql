WITH spellings AS (
    SELECT entity, count(*) AS row_count,
           regexp_replace(trim(lower(nfc_normalize(entity)), ' '), ' +', ' ', 'g') AS canonical
    FROM ods_rates
    GROUP BY entity
)
SELECT entity, first_value(entity) OVER (same ORDER BY row_count DESC, entity) AS preferred_entity,
       row_count, (count(*) OVER same)::INT AS variant_count
FROM spellings
WINDOW same AS (PARTITION BY canonical)
QUALIFY variant_count > 1
