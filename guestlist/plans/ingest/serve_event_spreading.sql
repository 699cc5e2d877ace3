-- uses: located_messages, message_cells
WITH places AS (
    SELECT seq, string_agg(if(value = '-0.0', '0.0', value), ':' ORDER BY field) AS place
    FROM message_cells
    WHERE name IN ('venue_lon', 'venue_lat')
    GROUP BY seq
)
SELECT batch_id || ':' || place AS rowkey, event_lon, event_lat, count(*) AS events_num
FROM located_messages JOIN places USING (seq)
GROUP BY ALL
