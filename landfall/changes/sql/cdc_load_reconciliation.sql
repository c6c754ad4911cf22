-- What becomes of each day's rows.
SELECT slice_day, count(*) AS captured_rows, count(reason) AS rejected_rows,
       count(*) FILTER (reason IS NULL AND target_table IS NULL) AS unconfigured_rows,
       count(target_table) FILTER (reason IS NULL) AS accepted_rows,
       count(*) FILTER (moved) AS moved_rows,
       (SELECT count(*) FROM active_images AS i WHERE i.slice_day = r.slice_day) AS image_rows,
       (SELECT count(*) FROM active_images AS i
        WHERE i.slice_day = r.slice_day AND image.isDeleted = 'true') AS deleted_rows
FROM routed_rows AS r
WHERE version = 'active' AND slice_day IS NOT NULL
GROUP BY slice_day
