-- The messages that move a business date.
SELECT DISTINCT hub_partition, sequence_number, source_table, row_key,
       before[business_date] AS old_date, data[business_date] AS new_date, change_sequence
FROM configured_changes
WHERE moved
