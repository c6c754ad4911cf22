-- All targets at the end of a stream that took them over with their earlier rows.
SELECT image.* FROM images_since_reload
UNION ALL
SELECT * FROM earlier_images
WHERE target_table NOT IN (SELECT target_table FROM images_since_reload WHERE reload_day NOTNULL)
