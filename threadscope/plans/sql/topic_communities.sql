WITH {{topic_posts}},
links AS (
    SELECT subreddit, score, id IN (SELECT id FROM topic_posts) AS is_on_topic
    FROM submissions WHERE NOT is_self AND created_utc BETWEEN epoch(DATE '2020-01-01') AND epoch(DATE '2022-12-31')
)
SELECT subreddit, count(*) AS n_links, count(*) FILTER (is_on_topic) AS n_on_topic,
    sum(if(is_on_topic, score, 0))::BIGINT AS topic_score, avg(is_on_topic::INTEGER) AS topic_share,
    avg(is_on_topic::INTEGER) / (SELECT avg(is_on_topic::INTEGER) FROM links) AS lift
FROM links GROUP BY subreddit HAVING n_on_topic > 0
