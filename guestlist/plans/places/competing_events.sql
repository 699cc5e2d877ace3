-- uses: records
WITH held AS (
    SELECT event_id, group_id, epoch_ms(starts_at) AS start_ms, venue_lon AS lon, venue_lat AS lat
    FROM records
    WHERE event_id <> '' AND group_id <> '' AND starts_at IS NOT NULL AND is_usable
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq DESC) = 1
),
pairs AS (
    SELECT a.event_id, 2 * 6371 * asin(least(1, sqrt(
               sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS km
    FROM held AS a JOIN held AS b ON b.start_ms BETWEEN a.start_ms - 10800000 AND a.start_ms + 10800000
    WHERE a.group_id <> b.group_id
)
SELECT event_id, group_id, count(km) AS rivals, min(km) AS nearest_km
FROM held LEFT JOIN (SELECT * FROM pairs WHERE km <= 10) USING (event_id)
GROUP BY ALL
