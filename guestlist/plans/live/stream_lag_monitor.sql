-- uses: validated_messages, flat_messages
WITH lags AS (
    SELECT seq, answered_ms IS NULL AS is_untimed, arrived_ms - answered_ms AS lag_ms,
           answered_ms < max(answered_ms) OVER (PARTITION BY id ORDER BY seq) AS is_stale
    FROM flat_messages
)
SELECT date_trunc('minute', epoch_ms(arrived_ms)) AS minute_start, count(*) AS messages,
       count(reject_reason) AS rejected, count(*) FILTER (is_untimed) AS untimed,
       count(*) FILTER (lag_ms < 0) AS early, count(*) FILTER (lag_ms > 10000) AS late,
       count(*) FILTER (is_stale) AS stale, max(lag_ms) AS max_lag_ms
FROM validated_messages LEFT JOIN lags USING (seq)
GROUP BY minute_start
