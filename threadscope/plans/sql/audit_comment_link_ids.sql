WITH {{dump_records}},
records AS (
    SELECT dump_file, if(json_type(j, 'link_id') = 'VARCHAR', substr(j ->> 'link_id', 4), '') AS thread,
        if(json_type(j, 'permalink') = 'VARCHAR', j ->> 'permalink', '') AS permalink
    FROM dump_objects WHERE kind = 'comment'
)
SELECT dump_file,
    CASE WHEN thread = '' THEN 'no_link_id' WHEN permalink = '' THEN 'no_permalink'
        WHEN thread = regexp_extract(permalink, '^/r/[^/]*/comments/([\p{L}\p{N}_]+)', 1) THEN 'match'
        ELSE 'mismatch' END AS status,
    count(*) AS n_comments,
    count(*) FILTER (
        thread <> '' AND permalink <> '' AND thread IN (SELECT entry FROM work_lists WHERE list_name = 'thread_ids')
    ) AS n_listed
FROM records GROUP BY ALL
