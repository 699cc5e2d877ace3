WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents
    UNION ALL
    SELECT item_id, true, text FROM benchmark
),
worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
places AS (
    SELECT id, is_item, size, position,
           list(word) OVER (PARTITION BY id, is_item ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT id, is_item, len(words) AS size, unnest(range(len(words))) AS position, unnest(words) AS word FROM worded)
),
item_windows AS (
    SELECT id::VARCHAR AS item, ahead AS words FROM places WHERE is_item AND (position = 0 OR len(ahead) = 13)
),
hits AS (
    SELECT id, item, unnest(range(position, position + len(words))) AS position
    FROM (SELECT *, unnest((SELECT list(DISTINCT len(words)) FROM item_windows)) AS length FROM places WHERE NOT is_item)
    JOIN item_windows ON ahead[:length] = words
),
totals AS (
    SELECT id, count(DISTINCT position) AS hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (id)
WHERE NOT is_item
