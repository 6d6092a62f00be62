WITH RECURSIVE cells AS (
    SELECT source_file, row_no, replace(COLUMNS(* EXCLUDE (source_file, row_no)), chr(0), '')
    FROM link_extracts WHERE NOT contains(source_file, 'misinfo')
),
filled AS (
    SELECT source_file, row_no, id, url, domain, title, permalink, url_overridden_by_dest, subreddit_id, subreddit,
        author,
        nullif(COLUMNS('created_utc$|^media$|^gildings$|^all_awardings$'), ''),
        coalesce(nullif(COLUMNS('^(upvote_ratio|score|gilded|num_comments|num_crossposts)$'), ''), '0'),
        coalesce(nullif(lower(COLUMNS('^(pinned|stickied|over_18|is_.*)$')), ''), 'false')
    FROM cells
),
typed AS (
    SELECT * EXCLUDE (created_utc, author_created_utc, upvote_ratio, score, gilded, num_comments, num_crossposts),
        author_created_utc IS NULL AS lacks_author_date, try_cast(upvote_ratio AS DECIMAL(9, 6)) AS upvote_ratio,
        try_cast(regexp_extract(COLUMNS('created_utc$|^(score|gilded|num_.*)$'), '^(-?\d+)(\.0)?$', 1) AS BIGINT)
    FROM filled
),
valid_posts AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY source_file, row_no) AS n, id, url, md5(url) AS url_hash, domain, title,
        permalink,
        created_utc, url_overridden_by_dest, subreddit_id, subreddit, author, author_created_utc, upvote_ratio,
        COLUMNS('^(score|gilded|num_.*)$')::INTEGER, COLUMNS('^(pinned|stickied|over_18|is_.*)$') = 'true',
        if(json_valid(media), media, to_json(media)::VARCHAR) AS media,
        if(json_valid(gildings), gildings, to_json(gildings)::VARCHAR) AS gildings,
        if(json_valid(all_awardings), all_awardings, to_json(all_awardings)::VARCHAR) AS all_awardings,
        source_file, row_no
    FROM typed
    WHERE COLUMNS('^(id|url|domain|title|created_utc|subreddit_id|subreddit|author|upvote_ratio)$') IS NOT NULL
      AND try_cast(COLUMNS('^(score|gilded|num_.*)$') AS INTEGER) IS NOT NULL
      AND COLUMNS('^(pinned|stickied|over_18|is_.*)$') IN ('true', 'false')
      AND (lacks_author_date OR author_created_utc IS NOT NULL)
),
{{added_posts}}
SELECT * FROM added_posts
