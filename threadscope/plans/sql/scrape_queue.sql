WITH entries AS (SELECT id, num_comments, url AS entry FROM submissions WHERE NOT is_self),
{{requests}}
SELECT id, url AS request_url, domain, num_comments, row_number() OVER (ORDER BY num_comments DESC, id) AS position
FROM requests r
WHERE NOT contains(right(entry, 6), '.')
  AND NOT EXISTS (FROM lookup_lists l WHERE list_name = 'blocked_domains' AND l.entry = r.domain)
  AND url_trimmed NOT IN (SELECT url_trimmed FROM articles)
