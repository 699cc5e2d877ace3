-- uses: line_fields
WITH numbered AS (
    SELECT *, count(*) FILTER (len(fields) >= 23) OVER (PARTITION BY file_path ORDER BY line_seq) AS run
    FROM line_fields
    WHERE line <> ''
)
SELECT min(line_seq) AS first_line_seq, file_path, count(*) AS pieces, sum(len(fields) - 1) = 22 AS repaired,
       string_agg(line, ' ' ORDER BY line_seq) AS line
FROM numbered
WHERE len(fields) < 23
GROUP BY file_path, run
