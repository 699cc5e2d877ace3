SELECT DISTINCT seq, id, mtime, response, guests, visibility,
    min(seq) OVER (PARTITION BY venue_id, venue_name, venue_lon, venue_lat) AS venue_key,
    min(seq) OVER (PARTITION BY event_id, event_name, event_time, event_url) AS event_key,
    min(seq) OVER (PARTITION BY mem_id, mem_name) AS member_key,
    min(seq) OVER (
        PARTITION BY group_id, group_name, group_topics, group_lon, group_lat, group_city, group_state, group_country
    ) AS group_key
FROM rsvp_archive
