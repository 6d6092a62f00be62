SELECT s.domain, count(*) AS n_links, count(a.id) AS n_scraped,
    count(*) FILTER (length(article_text) >= 100) AS n_usable,
    count(*) FILTER (html = 'timelimit error') AS n_timed_out,
    sum(if(length(article_text) >= 100, num_comments, 0)) / nullif(sum(num_comments), 0) AS comment_coverage
FROM submissions s LEFT JOIN articles a USING (url_hash) WHERE NOT is_self GROUP BY s.domain
