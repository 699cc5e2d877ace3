-- One row per group and topic in its latest topic list.
SELECT DISTINCT group_id, trim(name, ' ') AS topic
FROM (SELECT group_id, unnest(string_split(arg_max(group_topics, seq), ',')) AS name
      FROM rsvp_archive
      WHERE group_id <> ''
      GROUP BY group_id)
WHERE topic <> ''
