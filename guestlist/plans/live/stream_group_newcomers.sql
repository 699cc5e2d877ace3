-- uses: flat_messages
SELECT group_id, mem_id, seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, response,
       EXISTS (SELECT 1 FROM rsvp_archive WHERE rsvp_archive.mem_id = flat_messages.mem_id) AS seen_elsewhere
FROM flat_messages ANTI JOIN rsvp_archive USING (group_id, mem_id)
WHERE group_id <> '' AND mem_id <> ''
QUALIFY row_number() OVER (PARTITION BY group_id, mem_id ORDER BY seq) = 1
