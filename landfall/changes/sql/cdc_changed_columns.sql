-- The configured columns that each update changes.
SELECT DISTINCT hub_partition, sequence_number, source_table, row_key, column_name,
       before[column_name] AS old_value, data[column_name] AS new_value
FROM (SELECT *, unnest(configured) AS column_name FROM configured_changes)
WHERE operation = 'UPDATE' AND map_contains(before, column_name) AND map_contains(data, column_name)
  AND old_value IS DISTINCT FROM new_value
