WITH {{listed_requests}}
SELECT url_trimmed, arg_min(url, line_no) AS url, min(line_no) AS line_no, count(*) AS n_entries
FROM requests WHERE url_trimmed <> '' AND url_trimmed NOT IN (SELECT url_trimmed FROM articles)
GROUP BY url_trimmed
