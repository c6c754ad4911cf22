-- Lag per table and commit hour.
SELECT source_table, date_trunc('hour', committed) AS commit_hour, count(*) AS message_count,
       min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms, avg(lag_ms) AS mean_lag_ms,
       count(*) FILTER (lag_ms > 300000) AS late_count
FROM message_lags
GROUP BY ALL
