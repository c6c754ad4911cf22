-- All targets and the event table after every month is loaded in order.
WITH loaded AS (
    SELECT *, date_trunc('month', slice_day) AS month,
           max(month) FILTER (operation = 'REFRESH') OVER (PARTITION BY target_table) AS since
    FROM active_images WHERE slice_day NOTNULL
)
SELECT image.* FROM loaded WHERE since IS NULL OR month >= since
UNION ALL
SELECT * FROM earlier_images
WHERE target_table NOT IN (SELECT target_table FROM loaded WHERE since NOTNULL)
UNION ALL BY NAME
SELECT 'web_events' AS target_table, list_value(*COLUMNS(*)) AS cells
FROM (SELECT event.*, fullmsg FROM flat_events WHERE slice_day NOTNULL)
