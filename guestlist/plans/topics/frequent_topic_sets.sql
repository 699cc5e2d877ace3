-- uses: group_listings
WITH triples AS (
    SELECT a.group_id, concat_ws(',', a.topic, b.topic, c.topic) AS topic_set, c.topic AS last_topic
    FROM group_listings AS a
    JOIN group_listings AS b ON a.group_id = b.group_id AND a.topic < b.topic
    JOIN group_listings AS c ON b.group_id = c.group_id AND b.topic < c.topic
),
bundles AS (
    SELECT topic_set, 3 AS set_size FROM triples
    UNION ALL
    SELECT topic_set || ',' || topic, 4 FROM triples JOIN group_listings USING (group_id) WHERE last_topic < topic
)
SELECT topic_set, set_size, count(*) AS group_count,
       count(*) / (SELECT count(DISTINCT group_id) FROM group_listings) AS support
FROM bundles
GROUP BY topic_set, set_size
HAVING count(*) >= 3 AND 1000 * count(*) >= (SELECT count(DISTINCT group_id) FROM group_listings)
