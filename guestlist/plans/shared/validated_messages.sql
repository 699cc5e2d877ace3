-- Every message with its parsed payload and its reject reason, which is null for a valid one.
WITH parsed AS MATERIALIZED (
    SELECT seq, arrived_at, payload, floor(epoch_us(arrived_at) / 1000)::BIGINT AS arrived_ms,
           CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS doc
    FROM rsvp_messages
)
SELECT *, floor(arrived_ms / 10000)::BIGINT AS batch_id,
    CASE
        WHEN json_type(doc) <> 'OBJECT'
            OR len([kind FOR kind IN json_type(doc, ['$.venue', '$.event', '$.member', '$.group'])
                    IF kind NOT IN ('OBJECT', 'NULL')]) > 0
            THEN 'malformed_json'
        WHEN (doc ->> '$.rsvp_id') IS NULL THEN 'missing_id'
        WHEN json_type(doc, '$.group') = 'OBJECT'
            AND (json_type(doc, '$.group.group_topics') IS DISTINCT FROM 'ARRAY'
                 OR list_count(doc ->> '$.group.group_topics[*].topic_name')
                    < json_array_length(doc, '$.group.group_topics'))
            THEN 'bad_topics'
        WHEN len([millis FOR millis IN [doc ->> '$.mtime', doc ->> '$.event.time']
                  IF millis <> '' AND NOT (
                      regexp_full_match(millis, '[+-]?[0-9]+')
                      AND coalesce(try_cast(millis AS BIGINT) BETWEEN -62135596800000 AND 253402300799999, false)
                  )]) > 0
            THEN 'bad_time'
        WHEN (doc ->> '$.guests') IS NOT NULL AND NOT (
                regexp_full_match(doc ->> '$.guests', '[+-]?[0-9]+')
                AND try_cast(doc ->> '$.guests' AS INTEGER) IS NOT NULL)
            THEN 'bad_guests'
    END AS reject_reason
FROM parsed
