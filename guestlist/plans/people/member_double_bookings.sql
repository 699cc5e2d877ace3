-- uses: current_states, records
WITH starts AS (
    SELECT event_id, arg_max(starts_at, seq) AS starts_at
    FROM records
    WHERE event_id <> '' AND starts_at IS NOT NULL
    GROUP BY event_id
),
bookings AS (
    SELECT mem_id, event_id, starts_at, max(last_seq) AS seq
    FROM current_states JOIN starts USING (event_id)
    WHERE response = 'yes' AND mem_id <> ''
    GROUP BY ALL
)
SELECT mem_id, event_id, starts_at, lag(event_id) OVER diary AS clashing_event_id,
       epoch_ms(starts_at) - epoch_ms(lag(starts_at) OVER diary) AS gap_ms
FROM bookings
WINDOW diary AS (PARTITION BY mem_id ORDER BY starts_at, seq)
QUALIFY gap_ms < 7200000
