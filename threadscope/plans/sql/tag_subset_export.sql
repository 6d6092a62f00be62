WITH {{topic_posts}},
kept AS (FROM topic_posts WHERE list_has_any(split(tags, ','), ['lab leak', 'bioweapon']))
SELECT 'submission' AS kind, id, id AS submission_id FROM kept
UNION ALL SELECT 'article', article_id::VARCHAR, id FROM kept
UNION ALL SELECT 'comment', id, link_id FROM thread_comments WHERE link_id IN (SELECT id FROM kept)
