-- Which days load in strict mode, and what they write.
SELECT slice_day, if(rejected_rows > 0, 'failed', 'loaded') AS status, captured_rows, rejected_rows,
       if(rejected_rows > 0, 0, coalesce(targets, 0)) AS targets_written,
       if(rejected_rows > 0, 0, image_rows) AS rows_written
FROM cdc_load_reconciliation
LEFT JOIN (
    SELECT slice_day, count(DISTINCT target_table) AS targets FROM active_images GROUP BY ALL
) USING (slice_day)
