WITH {{article_tokens}}
SELECT * FROM thread_comments WHERE link_id IN (
    SELECT s.id FROM submissions s JOIN articles a USING (url_hash)
    WHERE s.created_utc BETWEEN epoch(DATE '2022-12-01') AND epoch(DATE '2022-12-31')
      AND a.id IN (SELECT doc FROM tokens WHERE stem = 'monkeypox')
)
