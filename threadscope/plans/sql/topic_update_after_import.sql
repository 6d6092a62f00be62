WITH RECURSIVE {{cleaned_dumps}},
pending AS (FROM cleaned),
{{imported}},
{{article_tokens}},
posts AS (SELECT id, url_hash, false AS is_new FROM submissions UNION ALL SELECT id, url_hash, true FROM added_posts),
threads AS (
    SELECT p.id AS submission_id, a.id AS article_id, is_new,
        (SELECT count(*) FROM thread_comments WHERE link_id = p.id) AS n_old_comments,
        (SELECT count(*) FROM added_comments WHERE link_id = p.id) AS n_new_comments
    FROM posts p JOIN articles a USING (url_hash)
    WHERE a.id IN (SELECT doc FROM tokens WHERE stem IN ('covid', 'coronavirus'))
)
SELECT * FROM threads WHERE is_new OR n_new_comments > 0
