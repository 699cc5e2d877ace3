-- uses: records, list_tokens
SELECT coalesce(event_date, 'null') AS rowkey, event_date, coalesce(keyword, '') AS hot_topic_keyword,
       count(keyword) AS occurance
FROM records LEFT JOIN list_tokens USING (group_topics)
GROUP BY event_date, keyword
QUALIFY row_number() OVER (PARTITION BY event_date ORDER BY occurance DESC, keyword) = 1
