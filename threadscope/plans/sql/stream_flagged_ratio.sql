WITH months AS (
    SELECT subreddit, {{utc_month}} AS month,
        sum(if(domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains'), score, 0))::BIGINT
            AS misinfo_score,
        sum(score)::BIGINT AS total_score
    FROM submissions WHERE NOT is_self GROUP BY subreddit, month
)
SELECT *, misinfo_score / nullif(total_score, 0) AS misinfo_ratio, coalesce(misinfo_ratio > 0.3, false) AS alert
FROM months
