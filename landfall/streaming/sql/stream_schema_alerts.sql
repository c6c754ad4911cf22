-- The tables and columns that the active feeds do not know.
SELECT 'new_table' AS alert, source_table, '' AS data_key
FROM change_rows
WHERE source_table NOT IN (SELECT source_table FROM feed_entries WHERE version = 'active')
UNION
SELECT 'new_column', source_table, data_key FROM cdc_schema_drift WHERE NOT is_configured
