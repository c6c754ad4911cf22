-- The provider target after one hour is loaded.
WITH loaded AS (
    SELECT image.* FROM active_images
    WHERE source_table = 'ref.provider'
      AND date_trunc('hour', folder_time) = TIMESTAMP '2024-01-29 03:00'
)
SELECT * FROM provider_image
WHERE NOT EXISTS (FROM loaded WHERE loaded.audit_msg_operation = 'REFRESH')
UNION ALL
SELECT cells[1], cells[2], cells[3], cells[4], cells[5], * EXCLUDE (target_table, cells) FROM loaded
