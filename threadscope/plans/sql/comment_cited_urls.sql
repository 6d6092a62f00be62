WITH entries AS (
    SELECT id, link_id, rtrim(unnest(regexp_extract_all(body, 'https?://[^\s\v"()\[\]<>]*')), '.,;:!?') AS entry
    FROM thread_comments
),
{{requests}},
urls AS (
    SELECT url_trimmed, regexp_extract(url_trimmed, {{domain_pattern}}, 1) AS domain,
        count(DISTINCT id) AS n_comments, count(DISTINCT link_id) AS n_threads
    FROM requests GROUP BY url_trimmed
)
SELECT *, domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains') AS flagged,
    url_trimmed IN (SELECT url_trimmed FROM articles) AS has_article
FROM urls WHERE domain <> ''
