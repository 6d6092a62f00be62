WITH attempts AS (
    SELECT url, regexp_extract(url, {{domain_pattern}}, 1) AS domain,
        CASE WHEN elapsed_ms > 10000 THEN 'late' WHEN html <> '' THEN 'good' ELSE 'failed' END AS ending
    FROM fetched_pages
)
SELECT domain, count(DISTINCT url) AS n_urls, count(*) AS n_attempts, count(*) FILTER (ending = 'late') AS n_timed_out,
    count(*) FILTER (ending = 'failed') AS n_failed,
    (n_urls - count(DISTINCT url) FILTER (ending = 'good')) / n_urls AS unreachable_share,
    domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'blocked_domains') AS is_blocked
FROM attempts WHERE domain <> '' GROUP BY domain
