WITH texts AS (
    SELECT {'id': id, 'field': field} AS doc, text
    FROM articles UNPIVOT (text FOR field IN (article_title, article_text, article_summary))
),
{{stems}},
fields AS (
    SELECT doc.id AS id, doc.field AS field, string_agg(pos || ':' || stem, ' ' ORDER BY pos) AS items FROM tokens
    WHERE word NOT IN (SELECT entry FROM lookup_lists WHERE list_name = 'stop_words') GROUP BY ALL
)
SELECT id, coalesce(max(items) FILTER (field = 'article_title'), '') AS title_lexemes,
    coalesce(max(items) FILTER (field = 'article_text'), '') AS text_lexemes,
    coalesce(max(items) FILTER (field = 'article_summary'), '') AS summary_lexemes
FROM articles LEFT JOIN fields USING (id) GROUP BY id
