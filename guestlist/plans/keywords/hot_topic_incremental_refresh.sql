-- uses: records, line_fields, list_tokens
WITH counts AS (
    SELECT event_date, coalesce(keyword, '') AS word, count(keyword) AS new_num,
           CASE WHEN bool_or(is_old) THEN count(keyword) FILTER (is_old) END AS old_num
    FROM (SELECT event_date, group_topics, true AS is_old FROM records
          UNION ALL
          SELECT left(fields[12], 10), fields[18], false FROM line_fields)
    LEFT JOIN list_tokens USING (group_topics)
    GROUP BY event_date, keyword
),
leaders AS (
    SELECT event_date, first(word ORDER BY new_num DESC, word) AS hot_topic, max(new_num) AS occ_num,
           first(word ORDER BY old_num DESC, word) FILTER (old_num IS NOT NULL) AS previous_hot_topic,
           max(old_num) AS previous_occ_num
    FROM counts
    GROUP BY event_date
)
SELECT *, CASE WHEN previous_occ_num IS NULL THEN 'added'
               WHEN hot_topic = previous_hot_topic AND occ_num = previous_occ_num THEN 'same'
               ELSE 'changed' END AS status
FROM leaders
