WITH {{listed_requests}}
SELECT line_no, entry AS url FROM requests r
WHERE NOT contains(right(entry, 6), '.')
  AND NOT EXISTS (FROM lookup_lists l WHERE list_name = 'blocked_domains' AND l.entry = r.domain)
