-- Missing, null and present values of each configured column.
SELECT source_table, column_name,
       count(*) FILTER (NOT map_contains(data, column_name)) AS missing_count,
       count(*) FILTER (data_types[column_name] = 'NULL') AS null_count,
       count(data[column_name]) AS value_count
FROM (
    SELECT source_table, unnest(configured) AS column_name
    FROM feed_entries WHERE version = 'active' AND is_used
)
LEFT JOIN change_rows USING (source_table)
GROUP BY ALL
