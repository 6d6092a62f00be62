-- Each step holds every link with the marks of its two ends. Odd steps mark communities, even steps domains.
WITH RECURSIVE steps(step, subreddit, domain, subreddit_mark, domain_mark) AS (
    SELECT 0, subreddit, domain, NULL::INTEGER,
        CASE WHEN domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains') THEN 0 END
    FROM submissions WHERE NOT is_self AND domain <> ''
    UNION ALL
    SELECT step + 1, subreddit, domain,
        coalesce(subreddit_mark, CASE WHEN step % 2 = 0
            AND count(domain_mark) OVER (PARTITION BY subreddit) / count(*) OVER (PARTITION BY subreddit) > 0.3
            THEN step // 2 + 1 END),
        coalesce(domain_mark, CASE WHEN step % 2 = 1
            AND count(subreddit_mark) OVER (PARTITION BY domain) / count(*) OVER (PARTITION BY domain) > 0.3
            THEN step // 2 + 1 END)
    FROM (FROM steps QUALIFY max(greatest(subreddit_mark, domain_mark)) OVER () >= step // 2)
)
SELECT 'domain' AS kind, domain AS name, domain_mark AS marked_round FROM steps WHERE domain_mark IS NOT NULL
UNION SELECT 'subreddit', subreddit, subreddit_mark FROM steps WHERE subreddit_mark IS NOT NULL
