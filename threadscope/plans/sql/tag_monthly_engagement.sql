WITH {{tagged_posts}}
SELECT tag, {{utc_month}} AS month, count(*) AS n_submissions, count(DISTINCT subreddit) AS n_subreddits,
    sum(score)::BIGINT AS score, sum((SELECT count(*) FROM thread_comments WHERE link_id = p.id))::BIGINT AS n_comments
FROM tagged_posts p GROUP BY tag, month
