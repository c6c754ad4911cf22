-- Changes that do not follow from their row's previous one.
WITH chained AS (
    SELECT source_table, data[configured[1]] AS row_key, change_sequence, operation, before,
           configured, lag(change_sequence) OVER chain AS previous_sequence,
           lag(operation) OVER chain AS last_operation, lag(data) OVER chain AS last_data
    FROM first_copies
    JOIN (FROM feed_entries WHERE version = 'active' AND is_used) USING (source_table)
    WHERE row_key <> 'COL NOT IN SOURCE' AND change_sequence <> ''
    WINDOW chain AS (PARTITION BY source_table, row_key ORDER BY change_sequence)
)
SELECT source_table, row_key, change_sequence, previous_sequence,
       CASE WHEN operation = 'INSERT' AND last_operation <> 'DELETE' THEN 'insert_on_live'
            WHEN operation <> 'INSERT' AND last_operation = 'DELETE' THEN 'change_after_delete'
            WHEN operation = 'UPDATE' AND list_bool_or([
                map_contains(before, name) AND map_contains(last_data, name)
                AND before[name] IS DISTINCT FROM last_data[name] FOR name IN configured
            ]) THEN 'before_mismatch' END AS problem
FROM chained
WHERE previous_sequence IS NOT NULL AND problem IS NOT NULL
