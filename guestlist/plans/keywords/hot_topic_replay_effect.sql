-- uses: line_fields, list_tokens
WITH dated AS (
    SELECT left(fields[12], 10) AS event_date, fields[18] AS group_topics,
           line_seq = min(line_seq) OVER (PARTITION BY line) AS is_first,
           count(*) OVER (PARTITION BY event_date) AS all_lines,
           count(DISTINCT line) OVER (PARTITION BY event_date) AS distinct_lines
    FROM line_fields
),
counts AS (
    SELECT event_date, all_lines, distinct_lines, coalesce(keyword, '') AS word, count(keyword) AS all_num,
           count(keyword) FILTER (is_first) AS distinct_num
    FROM dated LEFT JOIN list_tokens USING (group_topics)
    GROUP BY ALL
)
SELECT event_date,
       all_lines, first(word ORDER BY all_num DESC, word) AS all_hot_topic, max(all_num) AS all_occ_num,
       distinct_lines, first(word ORDER BY distinct_num DESC, word) AS distinct_hot_topic,
       max(distinct_num) AS distinct_occ_num,
       all_hot_topic <> distinct_hot_topic AS leader_differs
FROM counts
GROUP BY event_date, all_lines, distinct_lines
