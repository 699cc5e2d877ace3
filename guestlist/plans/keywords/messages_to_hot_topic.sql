-- uses: flat_messages, message_keywords
SELECT dates.event_date, coalesce(keyword, '') AS hot_topic, count(keyword) AS occ_num, messages
FROM (SELECT left(event_time, 10) AS event_date, count(*) AS messages FROM flat_messages GROUP BY ALL) AS dates
LEFT JOIN message_keywords ON dates.event_date IS NOT DISTINCT FROM message_keywords.event_date
GROUP BY dates.event_date, keyword, messages
QUALIFY row_number() OVER (PARTITION BY dates.event_date ORDER BY occ_num DESC, keyword) = 1
