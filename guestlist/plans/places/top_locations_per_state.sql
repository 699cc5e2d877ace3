-- uses: records
WITH points AS (
    SELECT group_state, event_lon, event_lat, count(*) AS events_num,
           count(DISTINCT nullif(venue_id, '')) AS venue_count,
           first(venue_name ORDER BY name_count DESC, venue_name) FILTER (venue_name <> '') AS venue_name
    FROM (SELECT *, count(*) OVER (PARTITION BY group_state, event_lon, event_lat, venue_name) AS name_count
          FROM records
          WHERE is_on_map)
    GROUP BY group_state, event_lon, event_lat
)
SELECT group_state,
       row_number() OVER (PARTITION BY group_state ORDER BY events_num DESC, event_lon, event_lat)::INTEGER AS place,
       event_lon, event_lat, events_num, venue_count, venue_name
FROM points
QUALIFY place <= 10
