-- Gives topic_posts: the posts of the standing topic, with article_id and tags.
{{article_tokens}},
{{mentions}},
topic_posts AS (
    SELECT s.*, a.id AS article_id, (SELECT string_agg(tag, ',' ORDER BY tag_no) FROM mentions WHERE doc = a.id) AS tags
    FROM submissions s JOIN articles a USING (url_hash)
    WHERE s.created_utc BETWEEN epoch(DATE '2020-01-01') AND epoch(DATE '2022-12-31')
      AND a.id IN (SELECT doc FROM tokens WHERE stem IN ('covid', 'coronavirus'))
)
