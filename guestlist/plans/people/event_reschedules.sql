-- uses: records
WITH steps AS (
    SELECT *, lag(starts_at) OVER answers AS old_start, row_number() OVER answers AS step
    FROM (SELECT DISTINCT seq, id, event_id, answered_at, starts_at
          FROM records
          WHERE event_id <> '' AND answered_at IS NOT NULL AND starts_at IS NOT NULL)
    WINDOW answers AS (PARTITION BY event_id ORDER BY answered_at, seq)
)
SELECT seq, event_id, answered_at AS noticed_at, old_start, starts_at AS new_start,
       old_start::DATE <> starts_at::DATE AS date_changed,
       (SELECT count(DISTINCT id) FROM steps WHERE event_id = moves.event_id AND step < moves.step) AS earlier_rsvps
FROM (SELECT * FROM steps WHERE old_start <> starts_at) AS moves
