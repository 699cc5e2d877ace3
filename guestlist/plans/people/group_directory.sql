-- uses: flat_messages
SELECT group_id, arg_max(COLUMNS('^group_(name|topics|city|state|country)$'), (source, seq)),
       count(DISTINCT (source, seq)) AS messages, count(DISTINCT nullif(event_id, '')) AS event_count,
       count(DISTINCT nullif(mem_id, '')) AS member_count
FROM (SELECT *, 0 AS source FROM rsvp_archive UNION ALL BY NAME SELECT *, 1 AS source FROM flat_messages)
WHERE group_id <> ''
GROUP BY group_id
