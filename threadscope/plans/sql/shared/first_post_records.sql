-- Needs dump_objects. Gives posts: the first record with a URL of each post id, without validation.
posts AS (
    SELECT dump_file, line_no, j ->> 'id' AS id,
        rtrim(regexp_replace(j ->> 'url', '^(http://)?(https://)?(www\.)?', ''), '/') AS url,
        if(json_type(j, 'subreddit') = 'VARCHAR', j ->> 'subreddit', NULL) AS subreddit
    FROM dump_objects
    WHERE kind = 'submission' AND json_type(j, 'id') = 'VARCHAR' AND json_type(j, 'url') = 'VARCHAR' AND url <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY dump_file, line_no) = 1
)
