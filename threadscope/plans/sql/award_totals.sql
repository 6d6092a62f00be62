WITH items AS (
    SELECT 'submission' AS kind, id, subreddit, all_awardings FROM submissions
    UNION ALL SELECT 'comment', id, subreddit, all_awardings FROM thread_comments
),
awards AS (
    SELECT *, if(json_type(award, 'count') LIKE '%BIGINT', try_cast(award ->> 'count' AS BIGINT), 1) AS times,
        if(json_type(award, 'coin_price') LIKE '%BIGINT', try_cast(award ->> 'coin_price' AS BIGINT), 0) AS price
    FROM (SELECT *, unnest(json_extract(try_cast(all_awardings AS JSON), '$[*]')) AS award FROM items)
    WHERE json_type(award, 'id') = 'VARCHAR'
)
SELECT kind, subreddit, award ->> 'id' AS award_id, count(DISTINCT id) AS n_items, sum(times)::BIGINT AS n_awards,
    sum(times * price)::BIGINT AS coins
FROM awards GROUP BY ALL
