SELECT CASE grouping(group_country, group_state, group_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world' END AS level,
       group_country, group_state, group_city, count(*) AS messages, count(DISTINCT id) AS rsvp_count,
       count(DISTINCT nullif(event_id, '')) AS event_count, count(DISTINCT nullif(mem_id, '')) AS member_count,
       count(DISTINCT nullif(group_id, '')) AS group_count
FROM rsvp_archive
GROUP BY ROLLUP (group_country, group_state, group_city)
