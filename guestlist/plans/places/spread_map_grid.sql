-- uses: records
SELECT zoom::INTEGER AS zoom, floor(event_lon * 2 ** zoom)::INTEGER AS cell_x,
       floor(event_lat * 2 ** zoom)::INTEGER AS cell_y,
       count(*) AS events_num, count(DISTINCT (event_lon, event_lat)) AS locations
FROM (SELECT event_lon, event_lat, unnest(range(8)) AS zoom FROM records WHERE is_on_map)
GROUP BY ALL
