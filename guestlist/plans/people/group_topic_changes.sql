WITH steps AS (
    SELECT *, lag(topics) OVER (PARTITION BY group_id ORDER BY seq) AS old_topics
    FROM (SELECT group_id, seq,
                 list_sort(list_distinct([nullif(trim(name, ' '), '') FOR name IN string_split(group_topics, ',')]))
                     AS topics
          FROM rsvp_archive
          WHERE group_id <> '' AND group_topics IS NOT NULL)
)
SELECT group_id, seq, [name FOR name IN topics IF name NOT IN old_topics] AS added,
       [name FOR name IN old_topics IF name NOT IN topics] AS removed
FROM steps
WHERE topics <> old_topics
