-- Each day's reload of a table against the one before.
WITH snapshots AS (
    SELECT DISTINCT ON (source_table, slice_day, row_key)
           source_table, slice_day, row_key, data_cells
    FROM configured_changes
    WHERE operation = 'REFRESH' AND row_key <> 'COL NOT IN SOURCE' AND slice_day IS NOT NULL
    ORDER BY enqueued DESC NULLS LAST, hub_partition DESC, sequence_number DESC
), pairs AS (
    SELECT source_table, slice_day AS reload_day,
           lag(slice_day) OVER (PARTITION BY source_table ORDER BY slice_day) AS earlier_day
    FROM (SELECT DISTINCT source_table, slice_day FROM snapshots)
    QUALIFY earlier_day IS NOT NULL
)
SELECT source_table, reload_day, row_key,
       CASE WHEN old_cells IS NULL THEN 'added' WHEN new_cells IS NULL THEN 'removed'
            ELSE 'changed' END AS difference, old_cells, new_cells
FROM (
    SELECT source_table, reload_day, row_key, data_cells AS old_cells
    FROM pairs JOIN snapshots USING (source_table) WHERE slice_day = earlier_day
) FULL JOIN (
    SELECT source_table, reload_day, row_key, data_cells AS new_cells
    FROM pairs JOIN snapshots USING (source_table) WHERE slice_day = reload_day
) USING (source_table, reload_day, row_key)
WHERE old_cells IS DISTINCT FROM new_cells
