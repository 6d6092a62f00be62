WITH {{topic_posts}},
days AS (
    SELECT {{utc_day}} AS day, sum(score)::BIGINT AS score
    FROM topic_posts WHERE list_has_any(split(tags, ','), ['lab leak', 'bioweapon']) GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER recent = 7 THEN avg(score) OVER recent END AS avg_7
FROM days WINDOW recent AS (ORDER BY day ROWS 6 PRECEDING)
