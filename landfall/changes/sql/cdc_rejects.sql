-- The rows that the active feeds reject.
SELECT hub_partition, sequence_number, capture_path, body, reason
FROM routed_rows
WHERE version = 'active' AND reason IS NOT NULL
