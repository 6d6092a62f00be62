SELECT count(*) AS n_articles, count(*) FILTER (length(article_text) < 100) AS n_short,
    count(*) FILTER (html = 'timelimit error') AS n_timed_out,
    count(*) FILTER (NOT contains(url_trimmed, '?')) AS n_without_query
FROM articles
