-- uses: records, list_tokens
WITH counts AS (
    SELECT event_date, token, keyword, count(*) AS occ_num,
           max(count(keyword)) OVER (PARTITION BY event_date) AS best_keyword_num
    FROM records JOIN list_tokens USING (group_topics)
    GROUP BY event_date, token, keyword
)
SELECT token, if(regexp_full_match(token, '[aA][nN][dD]'), 'stop_word', 'other_character') AS reason,
       sum(occ_num)::BIGINT AS occ_num, count(*) AS date_count,
       count(*) FILTER (occ_num > best_keyword_num) AS dates_ahead
FROM counts
WHERE keyword IS NULL
GROUP BY token
