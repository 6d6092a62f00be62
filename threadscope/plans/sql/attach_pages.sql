WITH {{listed_requests}},
answers AS (FROM fetched_pages QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url))
SELECT line_no, url, CASE WHEN elapsed_ms > 10000 THEN 'timeout' WHEN html IS NULL THEN 'error' ELSE 'ok' END AS status,
    if(elapsed_ms > 10000, 'timelimit error', html) AS html
FROM requests LEFT JOIN answers USING (url)
