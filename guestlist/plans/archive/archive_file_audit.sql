-- uses: line_fields
SELECT file_path,
       try_cast(regexp_extract(string_split(file_path, '/')[-2], '^rsvps-([0-9]{1,18})$', 1) AS BIGINT) AS batch_ms,
       count(*) AS line_count,
       count(*) FILTER (line = '') AS blank_lines,
       count(*) FILTER (len(fields) = 23) AS intact_lines,
       count(*) FILTER (len(fields) > 23) AS long_lines,
       count(*) FILTER (len(fields) < 23 AND line <> '') AS short_lines,
       count(*) FILTER (line_seq > first_line_seq AND line <> '') AS repeated_lines
FROM (SELECT *, min(line_seq) OVER (PARTITION BY line) AS first_line_seq FROM line_fields)
GROUP BY file_path
