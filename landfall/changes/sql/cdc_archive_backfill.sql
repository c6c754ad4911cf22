-- All targets after every day is loaded in order.
SELECT image.* FROM images_since_reload WHERE slice_day IS NOT NULL
UNION ALL
SELECT * FROM earlier_images
WHERE target_table NOT IN (SELECT target_table FROM images_since_reload WHERE reload_day NOTNULL)
