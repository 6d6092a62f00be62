WITH gaps AS (
    SELECT *, created_utc - lag(created_utc) OVER (PARTITION BY link_id ORDER BY created_utc) AS gap
    FROM thread_comments
),
numbered AS (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY link_id ORDER BY created_utc) AS burst FROM gaps)
SELECT link_id, min(created_utc) AS start_utc, max(created_utc) AS end_utc, count(*) AS n_comments,
    sum(score)::BIGINT AS score
FROM numbered GROUP BY link_id, burst
