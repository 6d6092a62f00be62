WITH {{article_tokens}}
SELECT * FROM articles
WHERE id IN (SELECT doc FROM tokens WHERE stem IN ('vaccin', 'trial', 'covid')
    GROUP BY doc HAVING count(DISTINCT stem) = 3)
