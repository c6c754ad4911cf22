-- Each reloaded table's latest reload with the changes since laid over it.
WITH base AS (
    SELECT configured_changes.*, first_hour
    FROM configured_changes
    JOIN (
        SELECT source_table, max(first_hour) AS first_hour FROM cdc_split_refreshes GROUP BY ALL
    ) USING (source_table)
    WHERE operation = 'REFRESH' AND slice_hour >= first_hour
), starts AS (
    SELECT source_table, coalesce(min(enqueued), min(first_hour)) AS start FROM base GROUP BY ALL
), counted AS (
    FROM base
    UNION ALL BY NAME
    FROM configured_changes JOIN starts USING (source_table)
    WHERE operation <> 'REFRESH' AND coalesce(committed, enqueued) >= start
)
SELECT source_table, row_key, data_cells AS cells, operation = 'REFRESH' AS from_reload
FROM counted
WHERE row_key <> 'COL NOT IN SOURCE'
QUALIFY operation <> 'DELETE' AND 1 = row_number() OVER (
    PARTITION BY source_table, row_key
    ORDER BY from_reload, change_sequence DESC NULLS LAST, enqueued DESC NULLS LAST,
             hub_partition DESC, sequence_number DESC
)
