-- uses: validated_messages, flat_messages, located_messages
WITH batches AS (
    SELECT batch_id, count(*) AS messages, count(reject_reason) AS rejected FROM validated_messages GROUP BY ALL
),
inserted AS (
    SELECT arg_min(batch_id, seq) AS batch_id FROM flat_messages ANTI JOIN rsvp_store ON id = rowkey GROUP BY id
),
spread AS (
    SELECT batch_id, count(DISTINCT (event_lon, event_lat)) AS locations, count(*) AS located
    FROM located_messages
    GROUP BY ALL
)
SELECT batch_id, messages, rejected, messages - rejected AS archived,
       (SELECT count(*) FROM inserted WHERE inserted.batch_id = batches.batch_id) AS new_ids,
       coalesce(locations, 0) AS locations, coalesce(located, 0) AS located
FROM batches LEFT JOIN spread USING (batch_id)
