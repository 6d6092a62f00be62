SELECT s.id AS submission_id, a.id AS article_id,
    trim(replace(split_part(s.url, '?', 1), '/./', '/'), '/: ') AS loose_key,
    if(contains(s.url || a.url_trimmed, '?'), 'query', 'cleaning') AS cause
FROM submissions s JOIN articles a
  ON trim(replace(split_part(s.url, '?', 1), '/./', '/'), '/: ')
   = trim(replace(split_part(a.url_trimmed, '?', 1), '/./', '/'), '/: ')
WHERE loose_key <> '' AND s.url_hash NOT IN (SELECT url_hash FROM articles)
