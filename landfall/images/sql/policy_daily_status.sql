-- Every policy's state at the end of every captured day, added up.
SELECT slice_day AS report_day, policy.product_code, policy.policy_status, count(*) AS policy_count,
       count(*) FILTER (policy.in_arrears = 'true') AS arrears_count,
       coalesce(sum(amounts[5]), 0)::DECIMAL(22, 2) AS premium_total
FROM (
    SELECT DISTINCT ON (slice_day, row_key) *
    FROM policy_log
    JOIN (SELECT DISTINCT slice_day FROM capture_rows WHERE hub = 'cdc')
        ON committed <= slice_day + INTERVAL 1 DAY
    ORDER BY log_no DESC
)
WHERE is_live
GROUP BY ALL
