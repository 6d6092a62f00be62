WITH {{listed_requests}},
bare AS (SELECT *, regexp_replace(nullif(entry, ''), '^(http://)?(https://)?(www\.)?', '') AS bare_entry FROM requests)
SELECT line_no, rtrim(bare_entry, '/') AS submission_url, trim(replace(bare_entry, '/./', '/'), '/: ') AS article_url,
    md5(submission_url) AS url_hash, domain, domain || regexp_replace(entry, {{domain_pattern}}, '') AS minimal_url,
    url AS request_url, split_part(entry, '?', 1) AS without_query
FROM bare
