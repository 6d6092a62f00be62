SELECT coalesce(s.id, c.link_id) AS thread_id, num_comments AS reported, count(c.id) AS "stored",
    CASE WHEN num_comments IS NULL THEN 'orphan' WHEN count(c.id) = num_comments THEN 'equal'
        WHEN count(c.id) < num_comments THEN 'fewer' ELSE 'more' END AS status
FROM submissions s FULL JOIN thread_comments c ON c.link_id = s.id GROUP BY thread_id, num_comments
