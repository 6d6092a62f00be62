WITH RECURSIVE edges AS (
    SELECT c.id, p.id AS parent, c.score FROM thread_comments c JOIN thread_comments p ON c.parent_id = 't1_' || p.id
),
reachable(id, ancestor) AS (
    SELECT id, parent FROM edges UNION SELECT r.id, e.parent FROM reachable r JOIN edges e ON e.id = r.ancestor
),
forest AS (FROM edges WHERE id NOT IN (SELECT id FROM reachable WHERE id = ancestor)),
descents(ancestor, score, steps) AS (
    SELECT parent, score, 1 FROM forest
    UNION ALL SELECT f.parent, d.score, steps + 1 FROM descents d JOIN forest f ON f.id = d.ancestor
)
SELECT ancestor AS id, count(*) FILTER (steps = 1) AS n_children, count(*) AS n_descendants,
    sum(score)::BIGINT AS descendant_score, max(steps) AS height
FROM descents GROUP BY ancestor
