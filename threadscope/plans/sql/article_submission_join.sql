SELECT url_hash, a.id AS article_id, a.domain AS article_domain, article_title, date_published, s.id AS submission_id,
    s.domain AS submission_domain, title, subreddit, created_utc, score, num_comments
FROM articles a JOIN submissions s USING (url_hash)
