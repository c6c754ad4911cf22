-- The rows that name a table and an operation.
SELECT * FROM envelope_rows WHERE source_table IS NOT NULL AND operation IS NOT NULL
