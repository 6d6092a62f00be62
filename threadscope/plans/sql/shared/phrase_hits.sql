-- Needs phrases(phrase). Gives phrase_hits(phrase, id) over the article texts.
texts AS (
    SELECT {'id': id, 'phrase': NULL} AS doc, article_text AS text FROM articles
    UNION ALL SELECT {'id': NULL, 'phrase': phrase}, phrase FROM phrases
),
{{stems}},
content AS (
    SELECT doc.id AS id, doc.phrase AS phrase, pos, stem FROM tokens
    WHERE word NOT IN (SELECT entry FROM lookup_lists WHERE list_name = 'stop_words')
),
wanted AS (SELECT *, count(*) OVER (PARTITION BY phrase) AS n_words FROM content WHERE phrase IS NOT NULL),
phrase_hits AS (
    SELECT DISTINCT wanted.phrase, content.id
    FROM wanted JOIN content USING (stem)
    WHERE content.id IS NOT NULL
    GROUP BY wanted.phrase, n_words, content.id, content.pos - wanted.pos
    HAVING count(*) = n_words
)
