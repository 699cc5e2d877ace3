SELECT left(event_time, 10) AS event_date,
       list({'group_topics': group_topics, 'num_of_events': num_of_events}
            ORDER BY group_topics NULLS FIRST, num_of_events) AS topic_lists,
       sum(num_of_events)::BIGINT AS messages
FROM (SELECT event_time, group_topics, count(*) AS num_of_events FROM rsvp_archive GROUP BY ALL)
GROUP BY event_date
