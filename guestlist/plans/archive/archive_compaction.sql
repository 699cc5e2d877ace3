-- uses: line_fields
WITH combined AS (
    SELECT id, guests, event_time, false AS is_from_text FROM rsvp_archive
    UNION ALL
    SELECT fields[1], try_cast(fields[4] AS INTEGER) AS guests, fields[12], true
    FROM line_fields
    WHERE len(fields) = 23 AND fields[1] IS NOT NULL AND regexp_full_match(fields[4], '[+-]?[0-9]+')
      AND guests IS NOT NULL
)
SELECT CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
            THEN try_cast(left(event_time, 10) AS DATE) END AS event_day,
       count(*) AS records, count(DISTINCT id) AS rsvps, count(*) FILTER (is_from_text) AS from_text,
       sum(guests)::BIGINT AS guests
FROM combined
GROUP BY event_day
