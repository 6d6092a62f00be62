SELECT c.id AS comment_id, c.author AS comment_author, c.score AS comment_score, s.id AS submission_id, s.subreddit,
    s.domain, s.score AS submission_score, c.created_utc - s.created_utc AS delay_seconds
FROM thread_comments c JOIN submissions s ON s.id = c.link_id
