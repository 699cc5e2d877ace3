-- uses: group_listings
WITH listings AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS group_count FROM group_listings
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS both_groups,
       a.group_count AS groups_a, b.group_count AS groups_b,
       count(*) * (SELECT count(DISTINCT group_id) FROM listings) / (a.group_count * b.group_count) AS lift
FROM listings AS a JOIN listings AS b ON a.group_id = b.group_id AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.group_count, b.group_count
HAVING count(*) >= 2
