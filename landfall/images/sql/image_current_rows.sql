-- The live last row of each policy and business date.
SELECT policy.*, change_sequence
FROM (SELECT DISTINCT ON (row_key, policy.start_date) * FROM policy_log ORDER BY log_no DESC)
WHERE is_live
