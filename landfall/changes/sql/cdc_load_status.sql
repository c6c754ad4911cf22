-- Each proposed target's outcome for February 2024.
WITH targets AS (
    SELECT target_table, list(DISTINCT len(configured) + 9) AS widths
    FROM feed_entries WHERE version = 'proposed' AND is_used GROUP BY ALL
), ready AS (
    SELECT target_table, count(*) AS rows
    FROM image_rows
    WHERE version = 'proposed' AND date_trunc('month', slice_day) = DATE '2024-02-01'
    GROUP BY ALL
)
SELECT target_table,
       CASE WHEN rows IS NULL THEN 'no_rows' WHEN width IS NULL THEN 'missing_target'
            WHEN widths <> [width] THEN 'column_mismatch' ELSE 'written' END AS status,
       coalesce(rows, 0) AS rows_ready, if(status = 'written', rows, 0) AS rows_written,
       CASE status
           WHEN 'missing_target' THEN format('table {} does not exist', target_table)
           WHEN 'column_mismatch' THEN format('{} has {} columns, but a feed makes {}',
                target_table, width, list_min([each FOR each IN widths IF each <> width]))
       END AS error
FROM targets
LEFT JOIN ready USING (target_table)
LEFT JOIN (SELECT target_table, count(*) AS width FROM target_columns GROUP BY ALL)
    USING (target_table)
