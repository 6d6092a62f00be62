WITH {{dump_records}},
{{first_post_records}}
SELECT p.id AS repost_id, p.subreddit, p.url, s.id AS stored_id, s.subreddit AS stored_subreddit
FROM posts p JOIN submissions s USING (url)
WHERE p.id NOT IN (SELECT id FROM submissions)
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY s.id) = 1
