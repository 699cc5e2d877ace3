-- uses: validated_messages
-- The valid messages as typed, nested records.
SELECT seq, arrived_at, arrived_ms, batch_id, payload,
    doc ->> '$.rsvp_id' AS rsvp_id,
    try_cast(doc ->> '$.mtime' AS BIGINT) AS mtime,
    doc ->> '$.response' AS response,
    try_cast(doc ->> '$.guests' AS INTEGER) AS guests,
    doc ->> '$.visibility' AS visibility,
    CASE WHEN json_type(doc, '$.venue') = 'OBJECT' THEN {
        'venue_id': doc ->> '$.venue.venue_id',
        'venue_name': doc ->> '$.venue.venue_name',
        'lon': degrees[1],
        'lat': degrees[2]
    } END AS venue,
    CASE WHEN json_type(doc, '$.event') = 'OBJECT' THEN {
        'event_id': doc ->> '$.event.event_id',
        'event_name': doc ->> '$.event.event_name',
        'time': try_cast(doc ->> '$.event.time' AS BIGINT),
        'event_url': doc ->> '$.event.event_url'
    } END AS event,
    CASE WHEN json_type(doc, '$.member') = 'OBJECT' THEN {
        'member_id': doc ->> '$.member.member_id',
        'member_name': doc ->> '$.member.member_name'
    } END AS member,
    CASE WHEN json_type(doc, '$.group') = 'OBJECT' THEN {
        'group_id': doc ->> '$.group.group_id',
        'group_name': doc ->> '$.group.group_name',
        'group_topics': doc ->> '$.group.group_topics[*].topic_name',
        'group_lon': degrees[3],
        'group_lat': degrees[4],
        'group_city': doc ->> '$.group.group_city',
        'group_state': doc ->> '$.group.group_state',
        'group_country': doc ->> '$.group.group_country'
    } END AS host_group
FROM (
    SELECT *,
        [CASE WHEN regexp_full_match(number, '[-+.0-9eE]+') THEN try_cast(number AS DOUBLE) END
         FOR number IN doc ->> ['$.venue.lon', '$.venue.lat', '$.group.group_lon', '$.group.group_lat']] AS degrees
    FROM validated_messages
    WHERE reject_reason IS NULL
)
