-- uses: record_keywords
SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY occ_num DESC, keyword)::INTEGER AS place,
       keyword, occ_num, occ_num / sum(occ_num) OVER (PARTITION BY event_date) AS share
FROM (SELECT event_date, keyword, count(*) AS occ_num FROM record_keywords GROUP BY ALL)
QUALIFY place <= 10
