WITH RECURSIVE members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS size
    FROM (SELECT DISTINCT subreddit, author FROM thread_comments WHERE author <> '[deleted]')
),
similarities AS (
    SELECT a.subreddit, b.subreddit AS other, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM members a JOIN members b USING (author) GROUP BY a.subreddit, b.subreddit, a.size, b.size
),
closest AS MATERIALIZED (
    SELECT subreddit, first(other ORDER BY similarity DESC, other) FILTER (other <> subreddit) AS nearest
    FROM similarities GROUP BY subreddit
),
ties(one, other) AS (FROM closest WHERE nearest IS NOT NULL UNION SELECT nearest, subreddit FROM closest),
connected(subreddit, other) AS (
    SELECT subreddit, subreddit FROM closest
    UNION SELECT subreddit, ties.other FROM connected JOIN ties ON ties.one = connected.other
)
SELECT subreddit, nearest, min(other) AS cluster_name, count(*) AS cluster_size
FROM closest JOIN connected USING (subreddit) GROUP BY subreddit, nearest
