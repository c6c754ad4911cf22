-- The policy log with its cells also as the named fields of `policy`.
SELECT *, {
    'policy_id': cells[1], 'product_code': cells[2], 'policy_status': cells[3],
    'cover_type': cells[4], 'premium': cells[5], 'start_date': cells[6], 'end_date': cells[7],
    'in_arrears': cells[8], 'previous_policy_id': cells[9], 'broker_code': cells[10]
} AS policy
FROM log_rows
WHERE target_table = 'policy_image'
