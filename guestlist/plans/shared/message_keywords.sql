-- uses: flat_messages
-- One row per valid message and occurrence of a keyword in it.
SELECT batch_id, left(event_time, 10) AS event_date,
       regexp_extract(piece, '^[\x00-\x20]*([A-Za-z0-9_]+)[\x00-\x20]*$', 1) AS keyword
FROM (SELECT batch_id, event_time, unnest(regexp_split_to_array(group_topics, '[, \x09-\x0D]')) AS piece
      FROM flat_messages)
WHERE lower(keyword) NOT IN ('', 'and')
