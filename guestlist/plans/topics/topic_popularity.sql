SELECT trim(name, ' ') AS topic, count(DISTINCT id) AS rsvp_count,
       count(DISTINCT nullif(group_id, '')) AS group_count, count(DISTINCT nullif(event_id, '')) AS event_count,
       count(DISTINCT nullif(mem_id, '')) AS member_count
FROM (SELECT *, unnest(string_split(group_topics, ',')) AS name FROM rsvp_archive)
WHERE topic <> ''
GROUP BY topic
