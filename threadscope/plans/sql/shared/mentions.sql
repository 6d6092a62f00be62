-- Needs tokens. Gives mentions(doc, tag_no, tag) for the watched phrases.
watched(tag_no, tag, first_stem, second_stem) AS (
    VALUES (1, 'myocarditis', 'myocard', NULL), (2, 'depopulate', 'depopul', NULL), (3, 'lab leak', 'lab', 'leak'),
        (4, 'bioweapon', 'bioweapon', NULL), (5, 'bio weapon', 'bio', 'weapon'), (6, '5g', '5g', NULL),
        (7, 'microchip', 'microchip', NULL), (8, 'event 201', 'event', '201'), (9, 'flu-like', 'flu', 'like'),
        (10, 'exaggerated flu', 'exagger', 'flu')
),
mentions AS (
    SELECT DISTINCT doc, tag_no, tag
    FROM (SELECT *, lead(stem) OVER (PARTITION BY doc ORDER BY pos) AS next_stem FROM tokens)
    JOIN watched ON stem = first_stem
    WHERE second_stem IS NULL OR second_stem = next_stem
)
