-- The keyed store's cells under the names of the flat record.
SELECT rowkey AS id, cf_basic_info.mtime AS mtime, cf_basic_info.response AS response,
       cf_basic_info.guests AS guests, cf_basic_info.visibility AS visibility,
       cf_venue.id AS venue_id, cf_venue.name AS venue_name, cf_venue.lon AS venue_lon, cf_venue.lat AS venue_lat,
       cf_event.id AS event_id, cf_event.name AS event_name, cf_event.time AS event_time, cf_event.url AS event_url,
       cf_member.id AS mem_id, cf_member.name AS mem_name,
       cf_group.id AS group_id, cf_group.name AS group_name, cf_group.topics AS group_topics,
       cf_group.lon AS group_lon, cf_group.lat AS group_lat,
       cf_group.city AS group_city, cf_group.state AS group_state, cf_group.country AS group_country
FROM rsvp_store
