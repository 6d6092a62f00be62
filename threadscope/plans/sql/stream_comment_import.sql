WITH RECURSIVE {{cleaned_dumps}},
pending AS (FROM cleaned),
{{imported}}
SELECT id, link_id, subreddit_id, author, created_utc, score, dump_file, line_no FROM added_comments
