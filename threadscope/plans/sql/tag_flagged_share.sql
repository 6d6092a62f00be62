WITH {{article_tokens}},
{{mentions}},
scored AS (
    SELECT tag, a.domain IN (SELECT entry FROM lookup_lists WHERE list_name = 'flagged_domains') AS is_flagged,
        (SELECT coalesce(sum(score), 0) FROM submissions s WHERE s.url_hash = a.url_hash) AS score
    FROM mentions JOIN articles a ON a.id = doc
)
SELECT tag, count(*) AS n_articles, count(*) FILTER (is_flagged) AS n_flagged, sum(score)::BIGINT AS total_score,
    sum(if(is_flagged, score, 0))::BIGINT AS flagged_score, flagged_score / nullif(total_score, 0) AS flagged_share
FROM scored GROUP BY tag
