SELECT domain, count(*) AS n_links
FROM (SELECT regexp_extract(url, {{domain_pattern}}, 1) AS domain FROM submissions WHERE NOT is_self)
WHERE domain <> '' AND domain NOT IN (SELECT entry FROM lookup_lists WHERE list_name = 'blocked_domains')
GROUP BY domain
