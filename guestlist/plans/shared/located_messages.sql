-- uses: flat_messages
-- The valid messages to US groups that have a venue.
SELECT *, if(venue_lon = 0, 0, venue_lon) AS event_lon, if(venue_lat = 0, 0, venue_lat) AS event_lat
FROM flat_messages
WHERE group_country = 'us' AND venue_id IS NOT NULL
