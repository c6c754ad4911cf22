-- Each current policy with what belongs to it.
SELECT p.row_key AS policy_id, p.cells[2] AS product_code, p.cells[3] AS policy_status,
       count(*) FILTER (c.target_table = 'member_image') AS member_count,
       count(*) FILTER (c.target_table = 'claim_image') AS claim_count,
       count(*) FILTER (c.target_table = 'payment_image') AS payment_count,
       coalesce(sum(c.amounts[7]) FILTER (c.target_table = 'claim_image'), 0)::DECIMAL(22, 2)
           AS claimed_total,
       coalesce(sum(c.amounts[4]) FILTER (c.target_table = 'payment_image'), 0)::DECIMAL(22, 2)
           AS paid_total
FROM last_log_rows AS p
LEFT JOIN (FROM last_log_rows WHERE is_live) AS c ON c.cells[2] = p.row_key
WHERE p.target_table = 'policy_image' AND p.is_live
GROUP BY ALL
