WITH {{extract_scores}}
SELECT domain, misinfo, NULL::BIGINT AS score FROM domain_labels
UNION ALL
SELECT domain, 'unknown', sum(score)::BIGINT
FROM links SEMI JOIN top_flagged USING (subreddit) SEMI JOIN suspects USING (subreddit)
    ANTI JOIN domain_labels USING (domain)
WHERE domain IS NOT NULL GROUP BY domain
