-- Messages that arrive after a newer change of their row.
SELECT hub_partition, sequence_number, source_table, row_key, change_sequence,
       max(change_sequence) OVER (
           PARTITION BY source_table, row_key
           ORDER BY enqueued NULLS FIRST, hub_partition, sequence_number
       ) AS newest_seen
FROM (SELECT DISTINCT ON (hub_partition, sequence_number) * FROM configured_changes)
WHERE row_key <> 'COL NOT IN SOURCE' AND change_sequence <> ''
QUALIFY change_sequence < newest_seen
