WITH phrases(phrase) AS (VALUES ('lab leak'), ('state of play'), ('the price of energy')),
{{phrase_hits}}
SELECT phrase, id FROM phrase_hits
