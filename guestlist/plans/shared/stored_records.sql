-- uses: stored_texts
-- The keyed store as typed flat records.
SELECT * REPLACE (
    try_cast(regexp_extract(guests, '^[+-]?[0-9]+$') AS INTEGER) AS guests,
    try_cast(venue_lon AS DOUBLE) AS venue_lon, try_cast(venue_lat AS DOUBLE) AS venue_lat,
    try_cast(group_lon AS DOUBLE) AS group_lon, try_cast(group_lat AS DOUBLE) AS group_lat)
FROM stored_texts
