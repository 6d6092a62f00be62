SELECT c.id AS comment_id, s.id AS submission_id, a.id AS article_id
FROM articles a JOIN submissions s USING (url_hash) JOIN thread_comments c ON c.link_id = s.id
