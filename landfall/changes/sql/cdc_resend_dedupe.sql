-- Each change once, with its number of copies.
SELECT hub_partition, sequence_number, source_table, operation, change_sequence, copies
FROM first_copies
