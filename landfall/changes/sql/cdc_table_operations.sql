-- Rows and messages per table name and operation.
SELECT schema_table, operation, count(*) AS row_count,
       count(DISTINCT (hub_partition, sequence_number)) AS message_count
FROM change_rows
GROUP BY ALL
