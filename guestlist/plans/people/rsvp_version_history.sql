WITH marked AS (
    SELECT *, (lag(response) OVER arrival = response AND lag(guests) OVER arrival = guests) IS NOT TRUE AS is_first
    FROM (SELECT DISTINCT id, seq, response, guests, mtime FROM rsvp_archive)
    WINDOW arrival AS (PARTITION BY id ORDER BY seq)
)
SELECT id, version, response, guests, arg_min(mtime, seq) AS mtime, min(seq) AS from_seq,
       lead(min(seq)) OVER (PARTITION BY id ORDER BY version) AS to_seq, count(*) AS messages
FROM (SELECT *, count(*) FILTER (is_first) OVER (PARTITION BY id ORDER BY seq)::INTEGER AS version FROM marked)
GROUP BY id, version, response, guests
