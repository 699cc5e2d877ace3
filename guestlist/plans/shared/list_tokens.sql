-- The non-empty tokens of every distinct topic list in either archive, repeats kept.
WITH lists AS (
    SELECT group_topics FROM rsvp_archive
    UNION
    SELECT string_split(line, chr(9))[18] FROM archive_lines
),
pieces AS (
    SELECT group_topics, unnest(regexp_split_to_array(group_topics, '[, \x09-\x0D]')) AS piece FROM lists
)
SELECT group_topics, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token,
       CASE WHEN regexp_full_match(token, '[A-Za-z0-9_]+') AND lower(token) <> 'and' THEN token END AS keyword
FROM pieces
WHERE token <> ''
