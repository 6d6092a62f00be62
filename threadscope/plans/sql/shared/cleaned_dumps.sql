-- Gives cleaned(kind, dump_file, line_no, line, reason, v), where v maps each column to its cleaned value as text.
{{dump_records}},
layout(kind, role, names) AS (
    VALUES ('submission', 'text!', 'id url domain title subreddit_id subreddit'),
        ('submission', 'text', 'permalink url_overridden_by_dest'),
        ('submission', 'author!', 'author'),
        ('submission', 'epoch!', 'created_utc'),
        ('submission', 'epoch', 'author_created_utc'),
        ('submission', 'ratio', 'upvote_ratio'),
        ('submission', 'counter', 'score gilded num_comments num_crossposts'),
        ('submission', 'flag', 'pinned stickied over_18 is_created_from_ads_ui is_self is_video'),
        ('submission', 'json', 'media gildings all_awardings'),
        ('comment', 'text!', 'id link_id body permalink subreddit_id subreddit'),
        ('comment', 'text', 'parent_id subreddit_type'),
        ('comment', 'author!', 'author'),
        ('comment', 'epoch!', 'created_utc'),
        ('comment', 'epoch', 'author_created_utc'),
        ('comment', 'counter', 'score gilded total_awards_received'),
        ('comment', 'flag', 'stickied is_submitter'),
        ('comment', 'json', 'gildings all_awardings')
),
raw_cells AS (
    SELECT kind, dump_file, line_no, name, role, json_type(j, name) AS type, j ->> name AS raw, j -> name AS nested,
        coalesce((j -> name)::VARCHAR, 'null') IN ('null', 'false', '0', '0.0', '""', '[]', '{}') AS falsy
    FROM dump_objects JOIN (SELECT kind, role, unnest(split(names, ' ')) AS name FROM layout) USING (kind)
),
cells AS (
    SELECT *, replace(CASE
        WHEN role = 'json' THEN if(falsy, NULL, json_normalize(nested)::VARCHAR)
        WHEN role = 'flag' THEN CASE WHEN falsy THEN 'false' WHEN type = 'BOOLEAN' THEN raw END
        WHEN falsy AND role IN ('counter', 'ratio') THEN '0'
        WHEN role = 'ratio' THEN try_cast(raw AS DECIMAL(9, 6))::VARCHAR
        WHEN role = 'counter' THEN try_cast(regexp_extract(raw, '^(-?\d+)(\.0)?$', 1) AS INTEGER)::VARCHAR
        WHEN role LIKE 'epoch%'
            THEN if(falsy, NULL, try_cast(regexp_extract(raw, '^(-?\d+)(\.0)?$', 1) AS BIGINT)::VARCHAR)
        WHEN type <> 'VARCHAR' THEN NULL
        WHEN name = 'url' THEN rtrim(regexp_replace(raw, '^(http://)?(https://)?(www\.)?', ''), '/')
        WHEN name = 'link_id' THEN if(starts_with(raw, 't3_'), raw[4:], NULL)
        WHEN name = 'subreddit_id' AND kind = 'comment' THEN if(starts_with(raw, 't5_'), raw[4:], NULL)
        ELSE raw END, chr(0), '') AS value
    FROM raw_cells
),
judged AS (
    SELECT kind, dump_file, line_no, map_from_entries(list((name, value))) AS v, CASE
        WHEN bool_or(name = 'url' AND (falsy OR value = '')) THEN 'no_url'
        WHEN bool_or(kind = 'comment' AND name IN ('link_id', 'subreddit_id') AND value IS NULL) THEN 'bad_prefix'
        WHEN bool_or(value IS NULL AND NOT falsy AND name <> 'author') THEN 'bad_value'
        WHEN bool_or(value IS NULL AND role LIKE '%!') THEN 'missing_value' END AS flaw
    FROM cells GROUP BY kind, dump_file, line_no
),
cleaned AS MATERIALIZED (
    SELECT kind, dump_file, line_no, line, v,
        CASE WHEN j IS NULL THEN 'malformed' WHEN v IS NULL THEN 'not_object' ELSE flaw END AS reason
    FROM dump_lines LEFT JOIN judged USING (kind, dump_file, line_no)
)
