WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9)) <> '' AS is_filled,
        min(line_no) FILTER (is_filled AND NOT json_valid(line)) OVER (PARTITION BY dump_file) AS first_bad_line
    FROM submission_dump
)
SELECT dump_file, first_bad_line IS NULL AS passed, first_bad_line,
    count(*) FILTER (is_filled AND coalesce(line_no < first_bad_line, true)) AS n_records
FROM lines GROUP BY ALL
