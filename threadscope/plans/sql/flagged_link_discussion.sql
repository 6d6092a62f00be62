SELECT s.subreddit, s.domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains') AS flagged,
    count(DISTINCT s.id) AS n_links, count(c.id) AS n_comments,
    count(DISTINCT nullif(c.author, '[deleted]')) AS n_commenters, count(*) FILTER (c.body = '[removed]') AS n_removed,
    median(c.score::DOUBLE) AS median_score
FROM submissions s LEFT JOIN thread_comments c ON c.link_id = s.id
WHERE NOT s.is_self GROUP BY 1, 2
