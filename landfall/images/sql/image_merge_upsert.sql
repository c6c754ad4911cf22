-- The live last row of each policy.
SELECT policy.*, change_sequence
FROM (SELECT DISTINCT ON (row_key) * FROM policy_log WHERE is_sliced ORDER BY log_no DESC)
WHERE is_live
