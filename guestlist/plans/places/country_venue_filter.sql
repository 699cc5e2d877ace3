-- uses: records
SELECT seq, id, group_id, venue_id, venue_name, event_lon, event_lat
FROM records
WHERE group_country = 'us' AND venue_id IS NOT NULL
