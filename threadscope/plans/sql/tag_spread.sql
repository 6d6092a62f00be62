WITH {{tagged_posts}},
firsts AS (
    SELECT tag, subreddit, first(id ORDER BY created_utc, id) AS first_id, min(created_utc) AS first_utc
    FROM tagged_posts GROUP BY tag, subreddit
)
SELECT *, first_utc - min(first_utc) OVER (PARTITION BY tag) AS lag_seconds,
    (rank() OVER (PARTITION BY tag ORDER BY first_utc))::INTEGER AS arrival
FROM firsts
