-- Gives dump_lines: the non-blank lines of both dumps, with j null where malformed; and dump_objects.
dump_lines AS MATERIALIZED (
    SELECT *, try_cast(line AS JSON) AS j
    FROM (SELECT 'submission' AS kind, * FROM submission_dump UNION ALL SELECT 'comment', * FROM comment_dump)
    WHERE trim(line, ' ' || chr(9)) <> ''
),
dump_objects AS (SELECT * FROM dump_lines WHERE json_type(j) = 'OBJECT')
