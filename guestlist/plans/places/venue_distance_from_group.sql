-- uses: records
SELECT group_id, venue_id,
       arg_max(2 * 6371 * asin(least(1, sqrt(
           sin(radians(venue_lat - group_lat) / 2) ** 2
           + cos(radians(venue_lat)) * cos(radians(group_lat)) * sin(radians(venue_lon - group_lon) / 2) ** 2
       ))), seq) AS distance_km,
       distance_km > 100 AS is_far,
       count(DISTINCT nullif(event_id, '')) AS event_count
FROM records
WHERE group_id <> '' AND venue_id <> '' AND is_usable AND isfinite(group_lon + group_lat)
  AND abs(group_lon) <= 180 AND abs(group_lat) <= 90 AND NOT (group_lon = 0 AND group_lat = 0)
GROUP BY group_id, venue_id
