-- uses: validated_messages
WITH outer_fields AS (
    SELECT seq, entry.key AS path, entry.type, entry.value
    FROM (SELECT seq, doc FROM validated_messages WHERE json_type(doc) = 'OBJECT'), json_each(doc) AS entry
),
fields AS (
    SELECT seq, path, type FROM outer_fields
    UNION ALL
    SELECT seq, parent.path || '.' || entry.key, entry.type
    FROM (SELECT * FROM outer_fields WHERE type = 'OBJECT') AS parent, json_each(parent.value) AS entry
)
SELECT path,
    CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
         ELSE 'number' END AS json_type,
    count(DISTINCT seq) AS messages,
    min(seq) AS first_seq,
    regexp_full_match(path, 'rsvp_id|mtime|response|guests|visibility|venue(\.(venue_id|venue_name|lon|lat))?'
        || '|event(\.(event_id|event_name|time|event_url))?|member(\.member_(id|name))?'
        || '|group(\.group_(id|name|topics|lon|lat|city|state|country))?') AS in_schema
FROM fields
GROUP BY ALL
