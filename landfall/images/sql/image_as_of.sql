-- Each policy's state at one moment.
SELECT policy.*, change_sequence, committed AS commit_time,
       coalesce(enqueued > TIMESTAMP '2024-01-30 15:00', false) AS arrived_late
FROM (
    SELECT DISTINCT ON (row_key) * FROM policy_log
    WHERE committed <= TIMESTAMP '2024-01-30 15:00'
    ORDER BY log_no DESC, enqueued NULLS FIRST
)
WHERE is_live
