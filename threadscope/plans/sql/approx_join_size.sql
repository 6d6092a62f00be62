WITH {{samples}}
SELECT per_mille, count(id) AS n_sampled, count(*) FILTER (has_article) AS n_joined,
    n_joined / (per_mille / 1000) AS estimate
FROM (VALUES (1), (3), (9)) sizes(per_mille) LEFT JOIN samples USING (per_mille) GROUP BY per_mille
