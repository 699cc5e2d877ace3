-- uses: record_keywords
WITH counts AS (
    SELECT event_day, keyword, count(*) AS occ_num FROM record_keywords WHERE event_day IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT today.*, coalesce(sum(prior.occ_num), 0)::BIGINT AS prior_num
    FROM counts AS today
    LEFT JOIN counts AS prior ON today.keyword = prior.keyword AND today.event_day - prior.event_day BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT event_day,
       row_number() OVER (PARTITION BY event_day ORDER BY 7 * occ_num - prior_num DESC, keyword)::INTEGER AS place,
       keyword, occ_num, prior_num, (7 * occ_num - prior_num) / 7 AS excess
FROM compared
WHERE 7 * occ_num > prior_num
QUALIFY place <= 5
