WITH days AS (SELECT {{utc_day}} AS day, count(*) AS n_submissions, sum(score)::BIGINT AS score FROM submissions
    GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER recent = 7 THEN avg(score) OVER recent END AS avg_7
FROM days WINDOW recent AS (ORDER BY day ROWS 6 PRECEDING)
