-- The keyed rows of every target's log, numbered in log order.
SELECT target_table, cells[1] AS row_key, cells, isDeleted <> 'true' AS is_live, is_sliced,
       audit_msg_changeSequence AS change_sequence,
       try_strptime(audit_msg_timestamp, '%Y-%m-%dT%H:%M:%S.%g') AS committed,
       try_strptime(audit_eventhub_EnqueuedTimeUtc, '%-m/%-d/%Y %-I:%M:%S %p') AS enqueued,
       [if(regexp_full_match(cell, '-?\d{1,9}(\.\d+)?'), cell::DECIMAL(12, 2), NULL)
        FOR cell IN cells] AS amounts,
       dense_rank() OVER (
           ORDER BY change_sequence NULLS FIRST, is_live,
                    [coalesce('=' || cell, '') FOR cell IN cells], audit_msg_timestamp NULLS FIRST
       ) AS log_no
FROM (
    SELECT image.*, folder_time IS NOT NULL AS is_sliced FROM active_images
    UNION ALL
    SELECT *, true FROM earlier_images
)
WHERE row_key <> 'COL NOT IN SOURCE'
