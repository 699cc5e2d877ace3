-- uses: message_cells
SELECT batch_id,
       string_agg(regexp_replace(coalesce(value, 'null'), '[\t\r\n]', ' ', 'g'), chr(9) ORDER BY field) AS line
FROM message_cells
GROUP BY seq, batch_id
