WITH {{extract_scores}}
SELECT *, (SELECT count(*) FROM links WHERE links.subreddit = top_flagged.subreddit) AS n_links FROM top_flagged
