WITH accused AS (SELECT domain FROM domain_labels WHERE misinfo = 'yes'),
cleared AS (SELECT domain FROM domain_labels WHERE misinfo = 'no'),
flagged AS (SELECT entry AS domain FROM lookup_lists WHERE list_name = 'flagged_domains'),
problems AS (
    SELECT domain, 'disputed' AS problem FROM (FROM accused INTERSECT FROM cleared)
    UNION ALL SELECT domain, 'cleared' FROM (FROM flagged INTERSECT FROM cleared EXCEPT FROM accused)
    UNION ALL SELECT domain, 'unlisted' FROM (FROM accused EXCEPT FROM cleared EXCEPT FROM flagged)
    UNION ALL SELECT domain, 'unreviewed' FROM (FROM flagged EXCEPT FROM accused EXCEPT FROM cleared)
)
SELECT p.domain, problem, count(s.id) AS n_links, coalesce(sum(score), 0)::BIGINT AS score
FROM problems p LEFT JOIN submissions s ON s.domain = p.domain AND NOT is_self
WHERE p.domain <> '' GROUP BY p.domain, problem
