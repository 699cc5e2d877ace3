WITH batches AS (
    SELECT DISTINCT try_cast(regexp_extract(string_split(file_path, '/')[-2], '^rsvps-([0-9]{1,18})$', 1) AS BIGINT)
        AS batch_ms
    FROM archive_lines
),
steps AS (
    SELECT batch_ms, lead(batch_ms) OVER (ORDER BY batch_ms) AS next_batch_ms, next_batch_ms - batch_ms AS step_ms
    FROM batches
)
SELECT batch_ms, next_batch_ms, interval_ms, step_ms // interval_ms - 1 AS missing_batches
FROM (SELECT *,
             (SELECT step_ms FROM steps GROUP BY step_ms ORDER BY count(step_ms) DESC, step_ms LIMIT 1) AS interval_ms
      FROM steps)
WHERE missing_batches > 0
