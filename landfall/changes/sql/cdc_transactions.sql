-- One row per source transaction.
SELECT transaction_id, count(*) AS change_count,
       list_sort(list(DISTINCT source_table)) AS source_tables,
       min(nullif(change_sequence, '')) AS first_sequence,
       max(nullif(change_sequence, '')) AS last_sequence,
       count(DISTINCT hub_partition) AS partition_count, count(DISTINCT slice_hour) AS hour_count
FROM first_copies
WHERE transaction_id <> ''
GROUP BY transaction_id
