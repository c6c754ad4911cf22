-- The first copy of each change.
SELECT *, count(*) OVER same_change AS copies
FROM change_rows
WINDOW same_change AS (
    PARTITION BY source_table, nullif(change_sequence, ''),
                 if(change_sequence <> '', NULL, [hub_partition, sequence_number])
)
QUALIFY row_number()
    OVER (same_change ORDER BY enqueued NULLS FIRST, hub_partition, sequence_number) = 1
