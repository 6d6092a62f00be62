WITH {{listed_requests}},
drawn AS (FROM (FROM requests ORDER BY line_no LIMIT 50000) ORDER BY md5('123' || entry), line_no LIMIT 100),
firsts AS (FROM articles QUALIFY id = min(id) OVER (PARTITION BY url_trimmed))
SELECT line_no, url_trimmed, id AS article_id, article_title, article_summary, left(html, 500) AS html_start
FROM drawn LEFT JOIN firsts USING (url_trimmed)
