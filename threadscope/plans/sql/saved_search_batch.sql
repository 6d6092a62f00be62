WITH phrases AS (SELECT DISTINCT entry AS phrase FROM lookup_lists WHERE list_name = 'saved_searches'),
{{phrase_hits}},
posts AS (
    SELECT DISTINCT phrase, s.id, s.score, (SELECT count(*) FROM thread_comments WHERE link_id = s.id) AS n_comments
    FROM phrase_hits JOIN articles a USING (id) JOIN submissions s USING (url_hash)
)
SELECT phrase, (SELECT count(*) FROM phrase_hits h WHERE h.phrase = phrases.phrase) AS n_articles,
    count(id) AS n_submissions, coalesce(sum(score), 0)::BIGINT AS score,
    coalesce(sum(n_comments), 0)::BIGINT AS n_comments
FROM phrases LEFT JOIN posts USING (phrase) GROUP BY phrase
