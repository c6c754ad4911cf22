-- The policy target, which has had a discount column since 2024-02-02.
SELECT policy_id, product_code, policy_status, cover_type, premium, start_date, end_date,
       in_arrears, previous_policy_id, broker_code, 'COL NOT IN SOURCE' AS discount_pct, isdeleted,
       COLUMNS('^audit_')
FROM policy_image
UNION ALL
SELECT cells[1], cells[2], cells[3], cells[4], cells[5], cells[6], cells[7], cells[8], cells[9],
       cells[10], * EXCLUDE (target_table, cells)
FROM (
    SELECT if(folder_time < TIMESTAMP '2024-02-02' OR NOT map_contains(sent, 'DISCOUNT_PCT'),
              'COL NOT IN SOURCE', sent['DISCOUNT_PCT']) AS discount_pct, image.*
    FROM active_images WHERE source_table = 'core.policy'
)
