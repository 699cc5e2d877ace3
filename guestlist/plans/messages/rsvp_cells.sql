-- uses: message_cells
SELECT seq, rowkey,
       CASE WHEN field <= 5 THEN 'basic_info' WHEN name LIKE 'mem%' THEN 'member'
            ELSE split_part(name, '_', 1) END AS family,
       split_part(name, '_', -1) AS qualifier,
       value
FROM message_cells
WHERE value IS NOT NULL
