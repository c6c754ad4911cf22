-- The image rows that no later day's reload erases.
SELECT *,
       max(slice_day) FILTER (operation = 'REFRESH') OVER (PARTITION BY target_table) AS reload_day
FROM active_images
QUALIFY reload_day IS NULL OR slice_day >= reload_day
