-- Gives tagged_posts: one row per post and tag of its article.
{{article_tokens}},
{{mentions}},
tagged_posts AS (SELECT DISTINCT tag, s.* FROM mentions JOIN articles a ON a.id = doc
    JOIN submissions s USING (url_hash))
