-- uses: record_keywords
WITH counts AS (
    SELECT group_country, group_state, group_city, keyword, count(*) AS occ_num,
           count(*) OVER (PARTITION BY keyword) AS city_count
    FROM record_keywords
    WHERE group_city <> ''
    GROUP BY group_country, group_state, group_city, keyword
),
scored AS (
    SELECT *, occ_num * ln((SELECT count(DISTINCT (group_country, group_state, group_city)) FROM counts)
                           / city_count) AS score
    FROM counts
)
SELECT group_country, group_state, group_city,
       row_number() OVER (PARTITION BY group_country, group_state, group_city
                          ORDER BY round(score, 6) DESC, keyword)::INTEGER AS place,
       keyword, occ_num, city_count, score
FROM scored
QUALIFY place <= 5
