-- The tables without an active feed.
SELECT source_table, count(*) AS row_count, list_sort(list(DISTINCT schema_table)) AS spellings,
       list_sort([key FOR key IN list_distinct(flatten(list(map_keys(data))))
                  IF key <> 'schema_table']) AS data_keys,
       min(enqueued) AS first_seen, max(enqueued) AS last_seen
FROM change_rows
WHERE source_table NOT IN (SELECT source_table FROM feed_entries WHERE version = 'active')
GROUP BY source_table
