-- All targets after one day is loaded.
WITH loaded AS (SELECT * FROM active_images WHERE slice_day = DATE '2024-01-31')
SELECT image.* FROM loaded
UNION ALL
SELECT * FROM earlier_images
WHERE target_table NOT IN (SELECT target_table FROM loaded WHERE operation = 'REFRESH')
