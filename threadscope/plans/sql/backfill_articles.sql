WITH entries AS (
    SELECT row_no, url AS entry, if(length(html) > 200, html, NULL) AS saved_html FROM saved_pages
    WHERE url IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY url)
),
{{requests}},
answers AS (FROM fetched_pages QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)),
alone AS (
    SELECT *, CASE WHEN url_trimmed IN (SELECT url_trimmed FROM articles) THEN 'known'
        WHEN NOT regexp_matches(url_trimmed, {{domain_pattern}}) THEN 'no_domain'
        WHEN coalesce(saved_html, html) IS NULL THEN 'download_error'
        WHEN coalesce(saved_html, html) = '' THEN 'parse_error' ELSE 'inserted' END AS own_outcome
    FROM requests LEFT JOIN answers USING (url)
)
SELECT row_no, url, url_trimmed,
    if(row_no > min(row_no) FILTER (own_outcome = 'inserted') OVER (PARTITION BY url_trimmed), 'known',
        own_outcome) AS outcome,
    CASE WHEN outcome = 'inserted' THEN if(saved_html IS NULL, 'fetched', 'saved') END AS html_source
FROM alone
