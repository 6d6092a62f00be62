WITH rekeyed AS (
    SELECT id, url, article_title, rtrim(regexp_replace(url, '^(http://)?(https://)?(www\.)?', ''), '/') AS url_trimmed
    FROM legacy_articles
)
SELECT id, url, url_trimmed, md5(url_trimmed) AS url_hash, article_title,
    count(*) OVER (PARTITION BY url_trimmed) - 1 AS n_removed
FROM rekeyed QUALIFY id = min(id) OVER (PARTITION BY url_trimmed)
