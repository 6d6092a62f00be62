WITH {{dump_records}},
records AS (
    SELECT kind, dump_file, try_cast(regexp_extract(dump_file, '\d{4}-\d{2}') || '-01' AS DATE) AS month,
        nullif(try_cast(regexp_extract(j ->> 'created_utc', '^(-?\d{1,11})(\.0)?$', 1) AS BIGINT), 0) AS created_utc,
        {{utc_day}} AS day
    FROM dump_objects
)
SELECT kind, dump_file, month, count(*) FILTER (day < month) AS n_earlier,
    count(*) FILTER (date_trunc('month', day) = month) AS n_in_month,
    count(*) FILTER (date_trunc('month', day) > month) AS n_later, count(*) FILTER (day IS NULL) AS n_undated,
    coalesce(max(month - day) FILTER (day < month), 0)::INTEGER AS max_days_late
FROM records WHERE month IS NOT NULL GROUP BY kind, dump_file, month
