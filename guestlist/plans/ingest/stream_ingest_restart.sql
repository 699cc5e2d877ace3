-- uses: flat_messages
SELECT batch_id, id, count(*) AS archived, current_response
FROM flat_messages
JOIN (SELECT id, arg_max(response, seq) AS current_response FROM flat_messages GROUP BY id) USING (id)
GROUP BY ALL
