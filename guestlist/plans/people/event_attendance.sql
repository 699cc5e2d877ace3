-- uses: current_states
SELECT event_id, arg_max_null(event_name, last_seq) AS event_name, arg_max_null(event_time, last_seq) AS event_time,
       count(*) FILTER (response = 'yes') AS yes_rsvps, count(*) FILTER (response = 'no') AS no_rsvps,
       count(*) - yes_rsvps - no_rsvps AS other_rsvps,
       sum(if(response = 'yes', 1 + greatest(guests::BIGINT, 0), 0))::BIGINT AS headcount
FROM current_states
WHERE event_id <> ''
GROUP BY event_id
