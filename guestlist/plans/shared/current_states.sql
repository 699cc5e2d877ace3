-- Per archived RSVP, the last non-null value of every column; arg_max skips nulls.
SELECT id, arg_max(COLUMNS(* EXCLUDE (id, seq)), seq), max(seq) AS last_seq, count(DISTINCT seq) AS messages
FROM rsvp_archive
GROUP BY id
