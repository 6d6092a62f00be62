WITH RECURSIVE rooted(id, depth, root_id) AS (
    SELECT id, 1, id FROM thread_comments WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT c.id, depth + 1, root_id FROM rooted JOIN thread_comments c ON c.parent_id = 't1_' || rooted.id
)
SELECT id, depth, root_id FROM thread_comments LEFT JOIN rooted USING (id)
