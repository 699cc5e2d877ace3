-- uses: records
WITH steps AS (
    SELECT id, lag(response) OVER arrival AS from_response, response AS to_response,
           guests::BIGINT - lag(guests) OVER arrival AS change,
           answered_at < lag(answered_at) OVER arrival AS is_backdated
    FROM (SELECT DISTINCT id, seq, response, guests, answered_at FROM records)
    WINDOW arrival AS (PARTITION BY id ORDER BY seq)
)
SELECT from_response, to_response, count(*) AS transitions, count(DISTINCT id) AS rsvp_count,
       sum(change)::BIGINT AS guest_change, count(*) FILTER (is_backdated) AS backdated
FROM steps
WHERE from_response IS NOT NULL
GROUP BY ALL
