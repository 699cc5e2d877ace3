-- uses: located_messages
WITH counts AS (
    SELECT date_trunc('minute', epoch_ms(arrived_ms)) AS minute_start, event_lon, event_lat, count(*) AS events_num
    FROM located_messages
    WHERE abs(event_lon) <= 180 AND abs(event_lat) <= 90 AND NOT (event_lon = 0 AND event_lat = 0)
    GROUP BY ALL
)
SELECT now.*, coalesce(sum(prior.events_num), 0)::BIGINT AS prior_num
FROM counts AS now
LEFT JOIN counts AS prior
  ON now.event_lon = prior.event_lon AND now.event_lat = prior.event_lat
 AND date_diff('minute', prior.minute_start, now.minute_start) BETWEEN 1 AND 10
GROUP BY now.minute_start, now.event_lon, now.event_lat, now.events_num
HAVING now.events_num >= 3 AND 10 * now.events_num > 3 * prior_num
