SELECT min(line_seq) AS line_seq, arg_min(file_path, line_seq) AS file_path, line,
       count(*) AS copies, count(DISTINCT file_path) AS files
FROM archive_lines
WHERE line <> ''
GROUP BY line
