-- The rows of the tables that only the proposed feeds take.
SELECT image.* FROM image_rows
WHERE version = 'proposed'
  AND source_table NOT IN (SELECT source_table FROM feed_entries WHERE version = 'active')
