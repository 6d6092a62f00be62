WITH RECURSIVE {{cleaned_dumps}},
pending AS (FROM cleaned),
{{imported}}
SELECT id, url, url_hash, subreddit, created_utc, score, dump_file, line_no FROM added_posts
