texts AS (SELECT id AS doc, article_text AS text FROM articles),
{{stems}}
