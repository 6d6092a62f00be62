SELECT table_name, coalesce(strftime(day, '%Y-%m'), 'none') AS month, count(*) AS n_rows, count(DISTINCT key) AS n_keys
FROM (
    SELECT 'submission' AS table_name, {{utc_day}} AS day, url_hash AS key FROM submissions
    UNION ALL SELECT 'comment', {{utc_day}}, link_id FROM thread_comments
    UNION ALL SELECT 'article', date_entered::DATE, url_hash FROM articles
)
GROUP BY ALL
