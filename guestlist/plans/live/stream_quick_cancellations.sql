-- uses: flat_messages
SELECT refusal.seq AS no_seq, max(acceptance.seq) AS yes_seq, id, refusal.event_id,
       arg_max(refusal.arrived_ms - acceptance.arrived_ms, acceptance.seq) AS gap_ms
FROM flat_messages AS refusal JOIN flat_messages AS acceptance USING (id)
WHERE refusal.response = 'no' AND acceptance.response = 'yes' AND acceptance.seq < refusal.seq
  AND refusal.arrived_ms - acceptance.arrived_ms BETWEEN 0 AND 600000
GROUP BY ALL
