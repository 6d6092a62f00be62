WITH {{topic_posts}}
SELECT tags, count(DISTINCT article_id) AS n_articles FROM topic_posts WHERE tags IS NOT NULL GROUP BY tags
