-- uses: line_fields, stored_texts
WITH archive AS (
    SELECT fields[1] AS id, fields[2] AS mtime, fields[3] AS response, fields[4] AS guests
    FROM line_fields
    WHERE len(fields) = 23 AND fields[1] IS NOT NULL
    QUALIFY line_seq = max(line_seq) OVER (PARTITION BY fields[1])
)
SELECT coalesce(archive.id, store.id) AS id,
       CASE WHEN store.id IS NULL THEN 'archive_only' WHEN archive.id IS NULL THEN 'store_only'
            ELSE 'differs' END AS status,
       archive.mtime AS archive_mtime, archive.response AS archive_response, archive.guests AS archive_guests,
       store.mtime AS store_mtime, store.response AS store_response, store.guests AS store_guests
FROM archive FULL JOIN stored_texts AS store ON archive.id = store.id
WHERE archive.id IS DISTINCT FROM store.id OR archive.mtime IS DISTINCT FROM store.mtime
   OR archive.response IS DISTINCT FROM store.response OR archive.guests IS DISTINCT FROM store.guests
