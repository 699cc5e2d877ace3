-- uses: records
WITH firsts AS (
    SELECT event_id, floor((epoch_ms(starts_at) - epoch_ms(answered_at)) / 86400000)::INTEGER AS days_before
    FROM records
    WHERE response = 'yes' AND event_id <> '' AND answered_at IS NOT NULL AND starts_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
)
SELECT event_id, days_before, count(*) AS signups,
       sum(count(*)) OVER (PARTITION BY event_id ORDER BY days_before DESC)::BIGINT AS running_signups,
       running_signups / sum(count(*)) OVER (PARTITION BY event_id) AS running_share
FROM firsts
GROUP BY event_id, days_before
