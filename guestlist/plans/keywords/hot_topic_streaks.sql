-- uses: record_keywords
WITH leaders AS (
    SELECT group_country, event_day, keyword, count(*) AS occ_num
    FROM record_keywords
    WHERE event_day IS NOT NULL
    GROUP BY group_country, event_day, keyword
    QUALIFY row_number() OVER (PARTITION BY group_country, event_day ORDER BY occ_num DESC, keyword) = 1
),
marked AS (
    SELECT *, (lag(keyword) OVER days = keyword AND lag(event_day) OVER days = event_day - 1) IS NOT TRUE AS is_first
    FROM leaders
    WINDOW days AS (PARTITION BY group_country ORDER BY event_day)
)
SELECT group_country, first_day, max(event_day) AS last_day, keyword AS hot_topic,
       count(*)::INTEGER AS day_count, sum(occ_num)::BIGINT AS occ_num
FROM (SELECT *, max(event_day) FILTER (is_first) OVER (PARTITION BY group_country ORDER BY event_day) AS first_day
      FROM marked)
GROUP BY ALL
