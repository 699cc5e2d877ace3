-- uses: located_messages
SELECT batch_id, event_lon, event_lat, count(*) AS events_num FROM located_messages GROUP BY ALL
