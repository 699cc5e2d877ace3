-- uses: flat_messages
SELECT seq, make_timestamp(epoch_us(arrived_at)) AS arrived_at, id, mtime, response, guests
FROM flat_messages AS later
WHERE NOT EXISTS (
    SELECT 1 FROM rsvp_messages AS earlier
    WHERE earlier.payload = later.payload AND earlier.seq < later.seq
      AND epoch_us(later.arrived_at) - epoch_us(earlier.arrived_at) BETWEEN 0 AND 600000000
)
