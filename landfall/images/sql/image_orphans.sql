-- Current members, claims and payments without a current policy.
SELECT child.target_table, child.row_key, child.cells[2] AS policy_id,
       CASE WHEN coalesce(policy_id, 'COL NOT IN SOURCE') = 'COL NOT IN SOURCE' THEN 'no_reference'
            WHEN parent.row_key IS NULL THEN 'unknown' ELSE 'deleted' END AS reason
FROM last_log_rows AS child
LEFT JOIN (FROM last_log_rows WHERE target_table = 'policy_image') AS parent
    ON parent.row_key = child.cells[2]
WHERE child.target_table IN ('member_image', 'claim_image', 'payment_image')
  AND child.is_live AND parent.is_live IS NOT TRUE
