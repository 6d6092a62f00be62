SELECT key_name, key_value, count(*) AS approx_comments
FROM thread_comments UNPIVOT (key_value FOR key_name IN (link_id, subreddit, author))
GROUP BY key_name, key_value HAVING count(*) > 0.0015::DOUBLE * (SELECT count(*) FROM thread_comments)
