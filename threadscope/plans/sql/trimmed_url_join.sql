SELECT s.id AS submission_id, a.id AS article_id, a.url_trimmed
FROM submissions s JOIN legacy_articles a ON a.url_trimmed = left(rtrim(s.url, '/'), 100)
