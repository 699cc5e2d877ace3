-- uses: current_states, list_tokens
WITH coming AS (
    SELECT left(event_time, 10) AS event_date, group_topics, 1 + greatest(guests::BIGINT, 0) AS party,
           sum(party) OVER (PARTITION BY event_date)::BIGINT AS all_people
    FROM current_states
    WHERE response = 'yes'
)
SELECT event_date, coalesce(keyword, '') AS hot_topic, sum(if(keyword IS NULL, 0, party))::BIGINT AS people,
       all_people
FROM coming LEFT JOIN (SELECT DISTINCT group_topics, keyword FROM list_tokens) USING (group_topics)
GROUP BY event_date, keyword, all_people
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY people DESC, keyword) = 1
