-- uses: located_messages
SELECT event_lon, event_lat, sum(messages)::BIGINT AS events_num, count(*) AS batches, max(messages) AS peak_num
FROM (SELECT batch_id, event_lon, event_lat, count(*) AS messages FROM located_messages GROUP BY ALL)
GROUP BY ALL
