WITH RECURSIVE regulars AS MATERIALIZED (
    SELECT group_id, mem_id
    FROM rsvp_archive
    WHERE group_id <> '' AND mem_id <> ''
    GROUP BY ALL
    HAVING count(DISTINCT id) >= 2
),
links AS MATERIALIZED (
    SELECT DISTINCT a.group_id, b.group_id AS other FROM regulars AS a JOIN regulars AS b USING (mem_id)
),
reached AS (
    SELECT group_id, group_id AS origin FROM rsvp_archive WHERE group_id <> ''
    UNION
    SELECT other, origin FROM reached JOIN links USING (group_id) WHERE origin < other
),
labelled AS (SELECT group_id, min(origin) AS community_id FROM reached GROUP BY group_id)
SELECT *
FROM labelled
JOIN (SELECT community_id, count(DISTINCT group_id) AS community_groups, count(DISTINCT mem_id) AS community_regulars
      FROM labelled LEFT JOIN regulars USING (group_id)
      GROUP BY community_id) USING (community_id)
