-- uses: flat_messages
SELECT * EXCLUDE (arrived_at, arrived_ms, batch_id, payload, answered_ms) FROM flat_messages
