-- uses: nested_messages
-- The valid messages as flat records.
SELECT seq, arrived_at, arrived_ms, batch_id, payload, mtime AS answered_ms,
    rsvp_id AS id,
    coalesce(replace(strftime(epoch_ms(mtime), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z'), '') AS mtime,
    coalesce(response, '') AS response,
    coalesce(guests, 0) AS guests,
    coalesce(visibility, '') AS visibility,
    if(venue IS NULL, NULL, coalesce(venue.venue_id, '')) AS venue_id,
    if(venue IS NULL, NULL, coalesce(venue.venue_name, '')) AS venue_name,
    if(venue IS NULL, 0, coalesce(venue.lon, 'NaN')) AS venue_lon,
    if(venue IS NULL, 0, coalesce(venue.lat, 'NaN')) AS venue_lat,
    if(event IS NULL, NULL, coalesce(event.event_id, '')) AS event_id,
    if(event IS NULL, NULL, coalesce(event.event_name, '')) AS event_name,
    if(event IS NULL, NULL,
       coalesce(replace(strftime(epoch_ms(event.time), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z'), '')) AS event_time,
    if(event IS NULL, NULL, coalesce(event.event_url, '')) AS event_url,
    if(member IS NULL, NULL, coalesce(member.member_id, '')) AS mem_id,
    if(member IS NULL, NULL, coalesce(member.member_name, '')) AS mem_name,
    if(host_group IS NULL, NULL, coalesce(host_group.group_id, '')) AS group_id,
    if(host_group IS NULL, NULL, coalesce(host_group.group_name, '')) AS group_name,
    if(host_group IS NULL, NULL, coalesce(array_to_string(host_group.group_topics, ','), '')) AS group_topics,
    if(host_group IS NULL, 0, coalesce(host_group.group_lon, 'NaN')) AS group_lon,
    if(host_group IS NULL, 0, coalesce(host_group.group_lat, 'NaN')) AS group_lat,
    if(host_group IS NULL, NULL, coalesce(host_group.group_city, '')) AS group_city,
    if(host_group IS NULL, NULL, coalesce(host_group.group_state, '')) AS group_state,
    if(host_group IS NULL, NULL, coalesce(host_group.group_country, '')) AS group_country
FROM nested_messages
