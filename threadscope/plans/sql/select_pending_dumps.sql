SELECT kind, dump_file, try_cast(regexp_extract(dump_file, '\d{4}-\d{2}') || '-01' AS DATE) AS month,
    count(*) AS n_lines
FROM (SELECT 'submission' AS kind, * FROM submission_dump UNION ALL SELECT 'comment', * FROM comment_dump)
WHERE month >= DATE '2021-01-01' AND dump_file NOT IN (SELECT entry FROM lookup_lists WHERE list_name = 'done_dumps')
GROUP BY ALL
