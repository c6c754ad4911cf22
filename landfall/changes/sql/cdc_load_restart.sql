-- The rows that one uninterrupted run of all days leaves in empty targets.
SELECT target_table, operation, image.isDeleted = 'true' AS is_deleted, count(*) AS row_count
FROM images_since_reload
WHERE slice_day IS NOT NULL
GROUP BY ALL
