-- Needs valid_posts with an arrival number n. Gives added_posts: those that find their id and their URL free.
claims(n, id, url_hash, wins) AS (
    SELECT n, id, url_hash, false FROM valid_posts
    WHERE id NOT IN (SELECT id FROM submissions) AND url_hash NOT IN (SELECT url_hash FROM submissions)
    UNION ALL
    SELECT n, id, url_hash, n = min(n) OVER (PARTITION BY id) AND n = min(n) OVER (PARTITION BY url_hash)
    FROM (FROM claims QUALIFY NOT bool_or(wins) OVER (PARTITION BY id)
        AND NOT bool_or(wins) OVER (PARTITION BY url_hash))
),
added_posts AS (SELECT * EXCLUDE (n) FROM valid_posts WHERE n IN (SELECT n FROM claims WHERE wins))
