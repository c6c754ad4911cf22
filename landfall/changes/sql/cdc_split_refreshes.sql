-- Runs of consecutive hours with REFRESH rows.
WITH runs AS (
    SELECT source_table, target_table, slice_hour,
           slice_hour - to_hours(dense_rank() OVER (PARTITION BY source_table ORDER BY slice_hour))
               AS run
    FROM configured_changes
    WHERE operation = 'REFRESH' AND slice_hour IS NOT NULL
)
SELECT source_table, target_table, min(slice_hour) AS first_hour, last_hour,
       count(*) AS refresh_rows, count(*) FILTER (slice_hour < last_hour) AS rows_at_risk
FROM (SELECT *, max(slice_hour) OVER (PARTITION BY source_table, run) AS last_hour FROM runs)
GROUP BY ALL
