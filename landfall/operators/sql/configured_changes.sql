-- The changes that have an active feed, rejected or not.
SELECT * FROM routed_rows
WHERE version = 'active' AND target_table IS NOT NULL AND operation IS NOT NULL
