-- uses: line_fields, list_tokens
SELECT event_date, coalesce(keyword, '') AS hot_topic, count(keyword) AS occ_num
FROM (SELECT left(fields[12], 10) AS event_date, fields[18] AS group_topics FROM line_fields)
LEFT JOIN list_tokens USING (group_topics)
GROUP BY event_date, keyword
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY occ_num DESC, keyword) = 1
