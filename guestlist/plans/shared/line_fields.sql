-- Every archive line with its tab-separated fields.
SELECT *, [if(field IN ('null', '\N'), NULL, field) FOR field IN string_split(line, chr(9))] AS fields
FROM archive_lines
