WITH {{topic_posts}}
SELECT link_id AS submission_id, {{utc_day}} AS day, count(*) AS n_comments, sum(score)::BIGINT AS score
FROM thread_comments WHERE link_id IN (SELECT id FROM topic_posts) GROUP BY ALL
