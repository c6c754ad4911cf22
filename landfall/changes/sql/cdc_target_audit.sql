-- The rows that the requests leave in empty targets, against those of daily loads.
WITH loaded AS (
    SELECT image
    FROM active_images JOIN (FROM requested_files WHERE hub = 'cdc') USING (capture_path)
    QUALIFY request_id >= coalesce(
        max(request_id) FILTER (operation = 'REFRESH') OVER (PARTITION BY target_table), request_id
    )
), expected AS (
    SELECT image FROM images_since_reload WHERE slice_day NOTNULL
)
SELECT image.target_table,
       try_strptime(image.audit_eventhub_EnqueuedTimeUtc, '%-m/%-d/%Y %-I:%M:%S %p')::DATE
           AS enqueue_day,
       count(*) FILTER (side = 'expected') AS expected_rows,
       count(*) FILTER (side = 'loaded') AS loaded_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'surplus') AS surplus_rows
FROM (
    SELECT 'expected' AS side, image FROM expected
    UNION ALL SELECT 'loaded', image FROM loaded
    UNION ALL SELECT 'missing', image FROM (FROM expected EXCEPT ALL FROM loaded)
    UNION ALL SELECT 'surplus', image FROM (FROM loaded EXCEPT ALL FROM expected)
)
GROUP BY ALL
