WITH {{dump_records}},
ids AS (
    SELECT j ->> 'id' AS id, count(*) AS n_copies, count(DISTINCT line) AS n_versions, min(dump_file) AS first_file,
        first(line_no ORDER BY dump_file, line_no) AS first_line
    FROM dump_objects WHERE kind = 'comment' AND json_type(j, 'id') = 'VARCHAR' GROUP BY ALL
)
SELECT * FROM (SELECT *, id IN (SELECT id FROM thread_comments) AS "stored" FROM ids) WHERE n_copies > 1 OR "stored"
