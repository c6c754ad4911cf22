-- The keys and JSON types of each configured table.
SELECT source_table, data_key,
       CASE WHEN data_types[data_key] IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN data_types[data_key] = 'VARCHAR' THEN 'string'
            ELSE lower(data_types[data_key]) END AS json_type,
       list_contains(configured, data_key) AS is_configured, count(*) AS row_count,
       min(enqueued) AS first_seen, max(enqueued) AS last_seen
FROM (SELECT *, unnest(map_keys(data)) AS data_key FROM configured_changes)
WHERE data_key <> 'schema_table'
GROUP BY ALL
