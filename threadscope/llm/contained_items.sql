-- The benchmark leaks at the usual settings, by comparing all shingles. This DuckDB statement ignores scale.
WITH worded AS (
    SELECT 'item' AS kind, item_id AS id, text FROM benchmark UNION SELECT 'doc', doc_id, text FROM documents
),
texts AS (SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM worded),
widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE kind = 'item' AND len(words) > 0),
shingles AS (
    SELECT DISTINCT kind, id,
        unnest([list_aggr(words[n:n + width - 1], 'string_agg', ' ') FOR n IN range(1, len(words) - width + 2)]) AS shingle
    FROM texts JOIN widths ON kind = 'doc' OR width = least(len(words), 5)
),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_shingles FROM shingles WHERE kind = 'item')
SELECT id AS doc_id, item_id, n_shingles, count(*) AS n_shared, count(*) / n_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE kind = 'doc'
GROUP BY id, item_id, n_shingles HAVING 5 * count(*) >= 4 * n_shingles
