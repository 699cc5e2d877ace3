-- uses: flat_messages, message_cells, stored_texts
WITH new_cells AS (
    SELECT rowkey AS id, name, field, arg_max(value, seq) AS new_value
    FROM message_cells
    WHERE name <> 'id' AND value IS NOT NULL
    GROUP BY ALL
),
old_cells AS (
    SELECT * FROM stored_texts UNPIVOT (old_value FOR name IN (COLUMNS(* EXCLUDE (id))))
),
changes AS (
    SELECT id, string_agg(name, ',' ORDER BY field) AS changed_columns
    FROM new_cells LEFT JOIN old_cells USING (id, name)
    WHERE new_value IS DISTINCT FROM old_value
    GROUP BY id
),
latest AS (
    SELECT id, arg_max(response, seq) AS new_response, max(seq) AS last_seq FROM flat_messages GROUP BY id
)
SELECT id, if(rowkey IS NULL, 'insert', 'update') AS change_type, changed_columns,
       cf_basic_info.response AS old_response, new_response, last_seq
FROM changes JOIN latest USING (id) LEFT JOIN rsvp_store ON id = rowkey
