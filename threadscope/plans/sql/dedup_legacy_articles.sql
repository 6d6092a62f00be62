WITH step_one AS (SELECT id, url, min(id) OVER (PARTITION BY url_trimmed) AS lowest FROM legacy_articles),
step_two AS (SELECT id, min(id) OVER (PARTITION BY url) AS winner_id FROM step_one WHERE id = lowest)
SELECT id, 'same_url_trimmed' AS outcome, lowest AS winner_id FROM step_one WHERE id <> lowest
UNION ALL SELECT id, if(id = winner_id, 'kept', 'same_url'), winner_id FROM step_two
