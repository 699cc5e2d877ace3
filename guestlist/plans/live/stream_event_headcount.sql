-- uses: stored_records, upserted_records
SELECT event_id,
       coalesce(sum(party) FILTER (NOT is_final), 0)::BIGINT AS opening_headcount,
       coalesce(sum(party) FILTER (is_final), 0)::BIGINT AS headcount,
       count(party) FILTER (is_final) AS yes_rsvps
FROM (SELECT *, CASE WHEN response = 'yes' THEN 1 + greatest(coalesce(guests, 0)::BIGINT, 0) END AS party
      FROM (SELECT *, false AS is_final FROM stored_records UNION ALL SELECT *, true FROM upserted_records))
WHERE event_id <> ''
GROUP BY event_id
