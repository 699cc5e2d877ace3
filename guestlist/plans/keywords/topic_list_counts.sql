SELECT left(event_time, 10) AS event_date, group_topics, count(*) AS num_of_events
FROM rsvp_archive
GROUP BY event_time, group_topics
