WITH {{topic_posts}},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY tags) AS n_articles
    FROM (SELECT DISTINCT article_id, tags FROM topic_posts WHERE tags IS NOT NULL)
)
SELECT *, (dense_rank() OVER (ORDER BY n_articles DESC, tags))::INTEGER AS tag_rank FROM counted QUALIFY tag_rank <= 8
