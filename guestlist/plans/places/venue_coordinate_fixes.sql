-- uses: records
WITH latest AS (
    SELECT *
    FROM records
    WHERE group_id <> '' AND venue_id <> '' AND is_usable AND isfinite(group_lon + group_lat)
      AND abs(group_lon) <= 180 AND abs(group_lat) <= 90 AND NOT (group_lon = 0 AND group_lat = 0)
    QUALIFY row_number() OVER (PARTITION BY group_id, venue_id ORDER BY seq DESC) = 1
),
options AS (
    SELECT group_id, venue_id, group_lon, group_lat,
           unnest(['none', 'swap', 'negate_lon', 'negate_lat', 'negate_both']) AS fix,
           unnest([venue_lon, venue_lat, -venue_lon, venue_lon, -venue_lon]) AS lon,
           unnest([venue_lat, venue_lon, venue_lat, -venue_lat, -venue_lat]) AS lat
    FROM latest
),
measured AS (
    SELECT *, 2 * 6371 * asin(least(1, sqrt(
                  sin(radians(lat - group_lat) / 2) ** 2
                  + cos(radians(lat)) * cos(radians(group_lat)) * sin(radians(lon - group_lon) / 2) ** 2))) AS km
    FROM options
    WHERE abs(lat) <= 90
)
SELECT group_id, venue_id, max(km) FILTER (fix = 'none') OVER (PARTITION BY group_id, venue_id) AS distance_km,
       fix, if(lon = 0, 0, lon) AS fixed_lon, if(lat = 0, 0, lat) AS fixed_lat, km AS fixed_distance_km
FROM measured
QUALIFY row_number() OVER (PARTITION BY group_id, venue_id ORDER BY km, fix) = 1 AND distance_km > 100 AND km <= 100
