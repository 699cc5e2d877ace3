-- uses: flat_messages
WITH marked AS (
    SELECT *, arrived_ms - lag(arrived_ms) OVER (PARTITION BY mem_id ORDER BY arrived_ms) > 300000 AS follows_pause
    FROM flat_messages
    WHERE mem_id <> ''
)
SELECT mem_id, epoch_ms(min(arrived_ms)) AS session_start, epoch_ms(max(arrived_ms)) AS session_end,
       count(*) AS messages, count(*) FILTER (response = 'yes') AS yes_messages,
       count(DISTINCT nullif(event_id, '')) AS event_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY mem_id ORDER BY arrived_ms) AS sitting FROM marked)
GROUP BY mem_id, sitting
