-- uses: message_keywords
WITH leaders AS (
    SELECT moments.event_date, moments.batch_id, keyword AS hot_topic, count(*) AS occ_num
    FROM (SELECT DISTINCT event_date, batch_id FROM message_keywords) AS moments
    JOIN message_keywords AS seen
      ON seen.event_date IS NOT DISTINCT FROM moments.event_date AND seen.batch_id <= moments.batch_id
    GROUP BY moments.event_date, moments.batch_id, keyword
    QUALIFY row_number() OVER (PARTITION BY moments.event_date, moments.batch_id ORDER BY occ_num DESC, keyword) = 1
)
SELECT *, lag(hot_topic) OVER (PARTITION BY event_date ORDER BY batch_id) AS previous_hot_topic
FROM leaders
QUALIFY hot_topic IS DISTINCT FROM previous_hot_topic
