-- Needs texts(doc, text). Gives tokens(doc, pos, word, stem), with each word's Porter2 stem.
words AS MATERIALIZED (
    -- DuckDB lower-cases letter by letter, so Unicode's two special cases are applied first.
    SELECT doc, generate_subscripts(found, 1) AS pos,
        lower(regexp_replace(replace(unnest(found), 'İ', 'i' || chr(775)), '(\p{L})Σ$', '\1ς')) AS word
    FROM (SELECT doc, regexp_extract_all(text, '[\p{L}\p{N}]+') AS found FROM texts)
),
marked AS (
    SELECT word, regexp_replace(word, '(^|[aeiouy])y', '\1Y', 'g') AS w FROM (SELECT DISTINCT word FROM words)
),
first_region AS (
    SELECT *, coalesce(nullif(length(regexp_extract(w, '^(gener|commun|arsen|.*?[aeiouy][^aeiouy])')), 0),
        length(w)) AS r1
    FROM marked
),
step_0 AS MATERIALIZED (
    SELECT *, coalesce(r1 + nullif(length(regexp_extract(w[r1 + 1:], '^.*?[aeiouy][^aeiouy]')), 0), length(w)) AS r2
    FROM first_region
),
step_1a AS MATERIALIZED (
    SELECT word, r1, r2, CASE
        WHEN w LIKE '%sses' OR w SIMILAR TO '.{2,}ie[ds]' THEN w[:-3]
        WHEN w SIMILAR TO '.?ie[ds]|.*[aeiouy].*[^us]s' THEN w[:-2]
        ELSE w END AS singular
    FROM step_0
),
step_1b AS MATERIALIZED (
    SELECT word, r1, r2, singular, regexp_replace(CASE
        WHEN singular SIMILAR TO '.*eed(ly)?' THEN if(length(base) >= r1, base || 'ee', singular)
        WHEN base = singular OR NOT regexp_matches(base, '[aeiouy]') THEN singular
        WHEN base SIMILAR TO '.*(at|bl|iz)' THEN base || 'e'
        WHEN base SIMILAR TO '.*(bb|dd|ff|gg|mm|nn|pp|rr|tt)' THEN base[:-2]
        WHEN length(base) <= r1 AND base SIMILAR TO '.*[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]' THEN base || 'e'
        ELSE base END, '(.[^aeiouy])[yY]$', '\1i') AS w
    FROM (SELECT *, regexp_replace(singular, '(eed|ed|ing)(ly)?$', '') AS base FROM step_1a)
),
step_2 AS MATERIALIZED (
    SELECT word, r1, r2, singular, CASE
        WHEN suffix = '' OR length(w) - length(suffix) < r1 THEN w
        WHEN suffix = 'ogi' THEN regexp_replace(w, 'logi$', 'log')
        WHEN suffix = 'li' THEN regexp_replace(w, '([cdeghkmnrt])li$', '\1')
        ELSE w[:length(w) - length(suffix)] || MAP {
            'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'abli': 'able', 'entli': 'ent', 'izer': 'ize',
            'ization': 'ize', 'ational': 'ate', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'aliti': 'al',
            'alli': 'al', 'fulness': 'ful', 'ousli': 'ous', 'ousness': 'ous', 'iveness': 'ive', 'iviti': 'ive',
            'biliti': 'ble', 'bli': 'ble', 'fulli': 'ful', 'lessli': 'less'
        }[suffix] END AS w
    FROM (
        SELECT *, regexp_extract(w, '(tional|enci|anci|abli|entli|izer|ization|ational|ation|ator|alism|aliti|alli|'
            || 'fulness|ousli|ousness|iveness|iviti|biliti|bli|ogi|fulli|lessli|li)$') AS suffix
        FROM step_1b
    )
),
step_3 AS MATERIALIZED (
    SELECT word, r1, r2, singular, CASE
        WHEN suffix = '' OR length(w) - length(suffix) < if(suffix = 'ative', r2, r1) THEN w
        ELSE w[:length(w) - length(suffix)] || MAP {
            'tional': 'tion', 'ational': 'ate', 'alize': 'al', 'icate': 'ic', 'iciti': 'ic', 'ical': 'ic',
            'ful': '', 'ness': '', 'ative': ''
        }[suffix] END AS w
    FROM (SELECT *, regexp_extract(w, '(tional|ational|alize|icate|iciti|ical|ful|ness|ative)$') AS suffix FROM step_2)
),
step_4 AS MATERIALIZED (
    SELECT word, r1, r2, singular, if(length(base) >= r2 AND w NOT SIMILAR TO '.*[^st]ion', base, w) AS w
    FROM (
        SELECT *, regexp_replace(w, '(al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|ion)$',
            '') AS base
        FROM step_3
    )
),
stems AS (
    SELECT word, coalesce(MAP {
        'skis': 'ski', 'skies': 'sky', 'dying': 'die', 'lying': 'lie', 'tying': 'tie', 'idly': 'idl',
        'gently': 'gentl', 'ugly': 'ugli', 'early': 'earli', 'only': 'onli', 'singly': 'singl'
    }[word], CASE
        WHEN length(word) <= 2 OR word IN ('sky', 'news', 'howe', 'atlas', 'cosmos', 'bias', 'andes') THEN word
        WHEN singular IN ('inning', 'outing', 'canning', 'herring', 'earring', 'proceed', 'exceed', 'succeed')
            THEN singular
        WHEN w SIMILAR TO '.*(e|ll)' AND length(w) > r2 THEN lower(w[:-2])
        WHEN w LIKE '%e' AND length(w) > r1 AND w NOT SIMILAR TO '(.*[^aeiouy][aeiouy][^aeiouywxY]|[aeiouy][^aeiouy])e'
            THEN lower(w[:-2])
        ELSE lower(w) END) AS stem
    FROM step_4
),
tokens AS MATERIALIZED (SELECT doc, pos, word, stem FROM words JOIN stems USING (word))
