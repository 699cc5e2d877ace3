-- uses: group_listings
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.topic AS source, b.topic AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.topic) AS share
    FROM group_listings AS a JOIN group_listings AS b ON a.group_id = b.group_id AND a.topic <> b.topic
    GROUP BY a.topic, b.topic
),
nodes AS MATERIALIZED (
    SELECT topic, count(target) AS neighbours, count(*) OVER () AS node_count
    FROM (SELECT DISTINCT topic FROM group_listings) LEFT JOIN links ON topic = source
    GROUP BY topic
),
ranks AS (
    SELECT 0 AS iteration, topic, neighbours, 1 / node_count AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, topic, ranks.neighbours,
           (0.15 + 0.85 * sum(if(ranks.neighbours = 0, score, 0)) OVER ()) / node_count
           + 0.85 * coalesce(received, 0)
    FROM ranks
    JOIN nodes USING (topic)
    LEFT JOIN (SELECT target, sum(score * share) AS received
               FROM ranks JOIN links ON topic = source
               GROUP BY target) ON topic = target
    WHERE iteration < 20
)
SELECT topic, neighbours, score FROM ranks WHERE iteration = 20
