-- All targets after every day but one is loaded in order.
WITH loaded AS (
    SELECT *,
           max(slice_day) FILTER (operation = 'REFRESH') OVER (PARTITION BY target_table) AS since
    FROM active_images WHERE slice_day <> DATE '2024-02-02'
)
SELECT image.* FROM loaded WHERE since IS NULL OR slice_day >= since
UNION ALL
SELECT * FROM earlier_images
WHERE target_table NOT IN (SELECT target_table FROM loaded WHERE since NOTNULL)
