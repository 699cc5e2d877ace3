-- uses: line_fields
SELECT fields[1] AS id, fields[2] AS mtime, fields[3] AS response, fields[4] AS guests, fields[5] AS visibility,
       fields[6] AS venue_id, fields[7] AS venue_name, fields[8] AS venue_lon, fields[9] AS venue_lat,
       fields[10] AS event_id, fields[11] AS event_name, fields[12] AS event_time, fields[13] AS event_url,
       fields[14] AS mem_id, fields[15] AS mem_name,
       fields[16] AS group_id, fields[17] AS group_name, fields[18] AS group_topics,
       fields[19] AS group_lon, fields[20] AS group_lat,
       fields[21] AS group_city, fields[22] AS group_state, fields[23] AS group_country
FROM line_fields
