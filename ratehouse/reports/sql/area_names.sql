-- Every entity with the name of its area and that area's number of names.
WITH RECURSIVE ties AS (
    SELECT unnest([entity, other]) AS entity, unnest([other, entity]) AS other
    FROM (
        SELECT entity, preferred_entity AS other FROM {{entity_name_variants}}
        UNION
        SELECT entity, current_entity FROM {{entity_rename_chains}}
    )
), connected AS (
    SELECT entity, entity AS member FROM ods_rates
    UNION
    SELECT connected.entity, ties.other FROM connected JOIN ties ON ties.entity = connected.member
)
SELECT entity, first(spelling ORDER BY last_load DESC, member) AS area, count(*) AS name_count
FROM connected JOIN (
    SELECT entity AS member, coalesce(preferred_entity, entity) AS spelling,
           max(load_date) AS last_load
    FROM ods_rates LEFT JOIN {{entity_name_variants}} USING (entity)
    GROUP BY ALL
) USING (member)
GROUP BY entity
