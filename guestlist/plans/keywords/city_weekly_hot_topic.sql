-- uses: records, list_tokens
WITH weekly AS (
    SELECT group_country, group_state, group_city, date_trunc('week', event_day)::DATE AS week_start, group_topics,
           count(*) OVER (PARTITION BY group_country, group_state, group_city, week_start) AS messages
    FROM records
    WHERE event_day IS NOT NULL
)
SELECT group_country, group_state, group_city, week_start, coalesce(keyword, '') AS hot_topic,
       count(keyword) AS occ_num, messages
FROM weekly LEFT JOIN list_tokens USING (group_topics)
GROUP BY group_country, group_state, group_city, week_start, keyword, messages
QUALIFY row_number() OVER (
    PARTITION BY group_country, group_state, group_city, week_start ORDER BY occ_num DESC, keyword) = 1
