WITH {{extract_scores}}
SELECT domain, sum(score)::BIGINT AS score, row_number() OVER (ORDER BY sum(links.score) DESC, domain) AS position
FROM links SEMI JOIN suspects USING (subreddit)
WHERE domain IS NOT NULL AND subreddit IN (SELECT entry FROM lookup_lists WHERE list_name = 'watched_subreddits')
GROUP BY domain
