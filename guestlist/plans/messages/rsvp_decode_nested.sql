-- uses: nested_messages
SELECT * EXCLUDE (arrived_at, arrived_ms, batch_id, payload) FROM nested_messages
