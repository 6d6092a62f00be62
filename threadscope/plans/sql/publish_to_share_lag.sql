WITH lags AS (
    SELECT a.domain, created_utc - floor(epoch_us(date_published) / 1000000)::BIGINT AS seconds
    FROM articles a JOIN submissions USING (url_hash) WHERE date_published >= TIMESTAMP '1900-01-01'
)
SELECT domain, count(*) AS n_pairs, count(*) FILTER (seconds < 0) AS n_negative,
    median(seconds) FILTER (seconds >= 0) AS median_lag, max(seconds) FILTER (seconds >= 0) AS max_lag
FROM lags GROUP BY domain
