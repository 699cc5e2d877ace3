-- uses: located_messages
SELECT epoch_ms((floor(answered_ms / 60000)::BIGINT - minutes_back) * 60000) AS window_start,
       event_lon, event_lat, count(*) AS events_num
FROM (SELECT answered_ms, event_lon, event_lat, unnest(range(5)) AS minutes_back
      FROM located_messages
      WHERE abs(arrived_ms - answered_ms) <= 600000)
GROUP BY ALL
