-- uses: records
WITH RECURSIVE points AS MATERIALIZED (
    SELECT event_lon, event_lat, count(*) AS events_num, row_number() OVER (ORDER BY event_lon, event_lat) AS node
    FROM records
    WHERE is_usable
    GROUP BY event_lon, event_lat
),
near AS MATERIALIZED (
    SELECT a.node, b.node AS other
    FROM points AS a JOIN points AS b ON b.event_lat BETWEEN a.event_lat - 0.01 AND a.event_lat + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.event_lat - b.event_lat) / 2) ** 2
        + cos(radians(a.event_lat)) * cos(radians(b.event_lat))
          * sin(radians(a.event_lon - b.event_lon) / 2) ** 2))) <= 1
),
cores AS MATERIALIZED (SELECT node FROM near GROUP BY node HAVING count(*) > 3),
reached AS (
    SELECT node, node AS origin FROM cores
    UNION
    SELECT other, origin FROM reached JOIN cores USING (node) JOIN near USING (node)
)
SELECT points.event_lon, points.event_lat, points.events_num, points.node IN (SELECT node FROM cores) AS is_core,
       hotspot.event_lon AS hotspot_lon, hotspot.event_lat AS hotspot_lat
FROM points
LEFT JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) USING (node)
LEFT JOIN points AS hotspot ON hotspot.node = origin
