WITH {{dump_records}},
{{first_post_records}}
SELECT url, count(*) AS n_posts, count(DISTINCT subreddit) AS n_subreddits,
    first(id ORDER BY dump_file, line_no) AS first_id
FROM posts GROUP BY url HAVING n_posts > 1
