-- uses: message_cells, stored_texts
WITH cells AS (
    SELECT id, name, arg_max(value, seq) AS value
    FROM (SELECT rowkey AS id, name, value, seq FROM message_cells
          UNION ALL
          SELECT id, name, value, -1e30::HUGEINT
          FROM stored_texts UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id)))))
    GROUP BY ALL
),
merged AS (
    SELECT id, map(list(name), list(value)) AS cell, list(name[:3]) FILTER (value IS NOT NULL) AS written
    FROM cells
    GROUP BY id
)
SELECT id AS rowkey,
    {'id': id, 'mtime': cell['mtime'], 'response': cell['response'], 'guests': cell['guests'],
     'visibility': cell['visibility']} AS cf_basic_info,
    CASE WHEN 'ven' IN written THEN
        {'id': cell['venue_id'], 'name': cell['venue_name'], 'lon': cell['venue_lon'], 'lat': cell['venue_lat']}
    END AS cf_venue,
    CASE WHEN 'eve' IN written THEN
        {'id': cell['event_id'], 'name': cell['event_name'], 'time': cell['event_time'], 'url': cell['event_url']}
    END AS cf_event,
    CASE WHEN 'mem' IN written THEN {'id': cell['mem_id'], 'name': cell['mem_name']} END AS cf_member,
    CASE WHEN 'gro' IN written THEN
        {'id': cell['group_id'], 'name': cell['group_name'], 'topics': cell['group_topics'],
         'lon': cell['group_lon'], 'lat': cell['group_lat'], 'city': cell['group_city'],
         'state': cell['group_state'], 'country': cell['group_country']}
    END AS cf_group
FROM merged
