WITH RECURSIVE edges AS MATERIALIZED (
    SELECT c.author AS source, p.author AS target, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY c.author) AS share
    FROM thread_comments c JOIN thread_comments p ON c.parent_id = 't1_' || p.id
    WHERE c.author <> p.author AND '[deleted]' NOT IN (c.author, p.author) GROUP BY c.author, p.author
),
nodes AS MATERIALIZED (
    SELECT author, count(*) OVER () AS n, author NOT IN (SELECT source FROM edges) AS is_silent,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE target = author)::BIGINT AS n_replies
    FROM (SELECT source AS author FROM edges UNION SELECT target FROM edges)
),
ranks(step, author, influence) AS (
    SELECT 0, author, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, author, 0.15 / n + 0.85 * (coalesce(amount, 0) + sum(if(is_silent, influence, 0)) OVER () / n)
    FROM ranks JOIN nodes USING (author) LEFT JOIN (
        SELECT target, sum(influence * share) AS amount FROM ranks JOIN edges ON source = author GROUP BY target
    ) ON target = author
    WHERE step < 20
)
SELECT author, n_replies, influence FROM ranks JOIN nodes USING (author) WHERE step = 20
