-- The columnar archive with its times read and its coordinates checked.
WITH timed AS (
    SELECT *,
        [CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
              THEN try_cast(text AS TIMESTAMP) END FOR text IN [mtime, event_time]] AS instants
    FROM rsvp_archive
)
SELECT * EXCLUDE (instants),
    instants[1] AS answered_at, instants[2] AS starts_at, instants[2]::DATE AS event_day,
    left(event_time, 10) AS event_date,
    if(venue_lon = 0, 0, venue_lon) AS event_lon, if(venue_lat = 0, 0, venue_lat) AS event_lat,
    isfinite(venue_lon + venue_lat) AND abs(venue_lon) <= 180 AND abs(venue_lat) <= 90
        AND NOT (venue_lon = 0 AND venue_lat = 0) AS is_usable,
    group_country = 'us' AND venue_id IS NOT NULL AND is_usable AS is_on_map
FROM timed
