SELECT subreddit, {{utc_day}} AS day, count(*) AS n_submissions, sum(score)::BIGINT AS score
FROM submissions GROUP BY ALL
