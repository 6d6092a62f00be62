SELECT id, if(a.date_published < TIMESTAMP '1900-01-01', NULL, a.date_published) AS date_published,
    left(a.article_text, 1000) AS article_text,
    coalesce(a.date_published < TIMESTAMP '1900-01-01', false) AS date_cleared,
    length(a.article_text) > 1000 AS text_cut
FROM articles a
