SELECT s.id AS submission_id, count(*) AS n_comments, sum(c.score)::BIGINT AS score,
    min(c.created_utc - s.created_utc) AS first_delay
FROM submissions s JOIN thread_comments c ON c.link_id = s.id
WHERE c.created_utc - s.created_utc BETWEEN 0 AND 3600 GROUP BY s.id
