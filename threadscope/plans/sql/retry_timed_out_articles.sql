WITH good AS (
    FROM fetched_pages WHERE html <> '' AND coalesce(elapsed_ms, 0) <= 10000
    QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)
)
SELECT id, url_hash, fetch_id, md5(coalesce(replace(good.html, chr(0), chr(65533)), a.html)) AS html_md5
FROM articles a LEFT JOIN good ON good.url = if(a.html = 'timelimit error', a.url, NULL)
