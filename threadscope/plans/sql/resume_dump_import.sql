WITH RECURSIVE {{cleaned_dumps}},
files AS (
    SELECT 'submission' AS kind, dump_file FROM submission_dump WHERE dump_file >= 'RS_2023-02.zst'
    UNION SELECT 'comment', dump_file FROM comment_dump WHERE dump_file >= 'RC_2023-06.zst'
),
pending AS (FROM cleaned SEMI JOIN files USING (kind, dump_file)),
{{imported}},
added AS (
    SELECT 'submission' AS kind, dump_file, line_no, id FROM added_posts
    UNION ALL SELECT 'comment', dump_file, line_no, id FROM added_comments
)
SELECT kind, dump_file, count(line) AS n_lines, count(id) AS n_added,
    count(line) FILTER (reason IS NULL AND id IS NULL) AS n_conflicts, count(reason) AS n_invalid
FROM files LEFT JOIN pending USING (kind, dump_file) LEFT JOIN added USING (kind, dump_file, line_no)
GROUP BY kind, dump_file
