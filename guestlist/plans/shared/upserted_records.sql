-- uses: stored_records, flat_messages
-- The keyed store after all valid messages; arg_max skips nulls.
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, seq)), seq)
FROM (
    SELECT *, -1e30::HUGEINT AS seq FROM stored_records
    UNION ALL BY NAME
    SELECT * EXCLUDE (arrived_at, arrived_ms, batch_id, payload, answered_ms) FROM flat_messages
)
GROUP BY id
