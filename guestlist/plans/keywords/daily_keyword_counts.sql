-- uses: record_keywords
SELECT event_date, keyword, count(*) AS occ_num FROM record_keywords GROUP BY ALL
