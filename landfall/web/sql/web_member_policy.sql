-- Each member hash's activity, member and policy.
WITH activity AS (
    SELECT member_id_hash, count(*) AS event_count, max(enqueued) AS last_seen
    FROM event_messages WHERE member_id_hash <> 'NV' GROUP BY ALL
)
SELECT DISTINCT ON (member_id_hash)
       activity.*, m.row_key AS member_id, m.cells[2] AS policy_id, p.cells[2] AS product_code,
       p.cells[3] AS policy_status
FROM activity
LEFT JOIN (FROM last_log_rows WHERE target_table = 'member_image' AND is_live) AS m
    ON m.cells[3] = member_id_hash
LEFT JOIN (FROM last_log_rows WHERE target_table = 'policy_image' AND is_live) AS p
    ON p.row_key = m.cells[2]
ORDER BY member_id
