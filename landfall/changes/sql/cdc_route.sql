-- Every change with its feed.
SELECT hub_partition, sequence_number, source_table, feed_no, target_table, operation,
       body_text AS body
FROM routed_rows
WHERE version = 'active' AND source_table IS NOT NULL AND operation IS NOT NULL
