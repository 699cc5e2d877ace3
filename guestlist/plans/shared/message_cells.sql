-- uses: flat_messages
-- Every flat column of every valid message as text, nulls included, with its position in the record.
WITH texts AS (
    SELECT seq, batch_id, id AS rowkey,
           COLUMNS(* EXCLUDE (seq, arrived_at, arrived_ms, batch_id, payload, answered_ms))::VARCHAR
    FROM flat_messages
),
cells AS (
    SELECT *, if(regexp_matches(name, '_(lon|lat)$'), try_cast(text AS DOUBLE), NULL) AS number
    FROM texts UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (seq, batch_id, rowkey))))
),
with_digits AS (
    SELECT *, trim(regexp_replace(text, 'e.*|[-.]', '', 'g'), '0') AS digits FROM cells
)
SELECT seq, batch_id, rowkey, name,
    list_position(['id', 'mtime', 'response', 'guests', 'visibility', 'venue_id', 'venue_name', 'venue_lon',
                   'venue_lat', 'event_id', 'event_name', 'event_time', 'event_url', 'mem_id', 'mem_name',
                   'group_id', 'group_name', 'group_topics', 'group_lon', 'group_lat', 'group_city',
                   'group_state', 'group_country'], name) AS field,
    CASE
        WHEN isnan(number) THEN 'NaN'
        WHEN number <> 0 AND (abs(number) < 1e-3 OR abs(number) >= 1e7)
            THEN if(number < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                 || 'E' || split_part(printf('%.14e', number), 'e', 2)::INTEGER
        ELSE text
    END AS value
FROM with_digits
