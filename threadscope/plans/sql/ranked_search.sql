WITH {{article_tokens}},
hits AS (
    SELECT doc, count(*) AS f, count(*) OVER (PARTITION BY stem) AS n
    FROM tokens WHERE stem IN ('covid', 'coronavirus', 'vaccin') GROUP BY doc, stem
),
lengths AS (
    SELECT doc, (SELECT count(*) FROM articles) AS n_all, count(*) / (SELECT count(*) FROM tokens) AS share_of_words
    FROM tokens GROUP BY doc
)
SELECT doc AS id, count(*)::INTEGER AS n_terms,
    sum(ln(1 + (n_all - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * share_of_words * n_all)))
        AS relevance
FROM hits JOIN lengths USING (doc) GROUP BY doc
