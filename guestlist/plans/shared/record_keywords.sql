-- uses: records, list_tokens
-- One row per archived record and occurrence of a keyword in it.
SELECT event_date, event_day, group_country, group_state, group_city, keyword
FROM records JOIN list_tokens USING (group_topics)
WHERE keyword IS NOT NULL
