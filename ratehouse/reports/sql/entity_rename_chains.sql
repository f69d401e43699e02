WITH RECURSIVE spans AS (
    SELECT entity, min(load_date) AS first_load_date, max(load_date) AS last_load_date
    FROM ods_rates GROUP BY entity
), loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT load_date FROM ods_rates)
), series AS (
    SELECT * FROM (
        SELECT entity, load_date, list((year, unemployment_rate) ORDER BY year) AS points
        FROM ods_rates WHERE unemployment_rate IS NOT NULL
        GROUP BY entity, load_date HAVING count(*) >= 5
    ) JOIN spans USING (entity) JOIN loads USING (load_date)
), links AS (
    SELECT unnest([a.entity, b.entity]) AS entity, unnest([b.entity, a.entity]) AS other
    FROM series a JOIN series b ON a.points = b.points AND a.load_no + 1 = b.load_no
    WHERE a.load_date = a.last_load_date AND b.load_date = b.first_load_date
), reach AS (
    SELECT entity, entity AS member FROM links
    UNION
    SELECT reach.entity, links.other FROM reach JOIN links ON links.entity = reach.member
), areas AS (
    SELECT reach.entity, first(member ORDER BY last_load_date DESC, member) AS current_entity,
           count(*) AS name_count
    FROM reach JOIN spans ON spans.entity = reach.member
    GROUP BY reach.entity
)
SELECT entity, current_entity, first_load_date, last_load_date, name_count
FROM areas JOIN spans USING (entity)
