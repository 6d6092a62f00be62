SELECT 'article_submission' AS measure, count(*) AS n_rows FROM articles JOIN submissions USING (url_hash)
UNION ALL
SELECT 'submission_comment', count(*) FROM submissions s JOIN thread_comments c ON c.link_id = s.id
UNION ALL
SELECT 'article_submission_comment', count(*)
FROM articles JOIN submissions s USING (url_hash) JOIN thread_comments c ON c.link_id = s.id
UNION ALL
SELECT 'comments_in_period', count(*) FROM thread_comments WHERE created_utc > 1622379661 AND created_utc < 1625144461
