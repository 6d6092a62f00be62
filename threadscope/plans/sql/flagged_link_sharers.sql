WITH links AS (SELECT * FROM submissions WHERE NOT is_self AND author <> '[deleted]')
SELECT author, (SELECT count(*) FROM links own WHERE own.author = links.author) AS n_links, count(*) AS n_flagged,
    count(DISTINCT domain) AS n_flagged_domains, count(DISTINCT subreddit) AS n_subreddits,
    sum(score)::BIGINT AS flagged_score
FROM links WHERE domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains')
GROUP BY author
