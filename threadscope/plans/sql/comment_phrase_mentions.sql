WITH texts AS (SELECT id AS doc, body AS text FROM thread_comments),
{{stems}},
{{mentions}}
SELECT tag AS phrase, {{utc_month}} AS month, count(*) AS n_comments, count(DISTINCT link_id) AS n_threads,
    count(DISTINCT nullif(author, '[deleted]')) AS n_authors
FROM mentions JOIN thread_comments ON doc = id GROUP BY ALL
