WITH {{topic_posts}}
SELECT id AS submission_id, article_id, subreddit, created_utc, score, tags,
    (SELECT count(*) FROM thread_comments WHERE link_id = p.id) AS n_comments
FROM topic_posts p
