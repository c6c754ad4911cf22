-- Every row of the change hub with its images and headers.
SELECT r.*, d.texts AS data, d.types AS data_types, b.texts AS before, b.types AS before_types,
       d.object AS data_json, b.object AS before_json,
       d.texts['schema_table'] AS schema_table, lower(d.texts['schema_table']) AS source_table,
       h.texts['operation'] AS operation, h.texts['changeSequence'] AS change_sequence,
       h.texts['timestamp'] AS commit_text, h.texts['streamPosition'] AS stream_position,
       h.texts['transactionId'] AS transaction_id,
       try_strptime(h.texts['timestamp'], '%Y-%m-%dT%H:%M:%S.%g') AS committed
FROM (SELECT * FROM capture_rows WHERE hub = 'cdc') AS r
LEFT JOIN (FROM json_members WHERE part = 'data') AS d USING (hub_partition, sequence_number)
LEFT JOIN (FROM json_members WHERE part = 'beforeData') AS b USING (hub_partition, sequence_number)
LEFT JOIN (FROM json_members WHERE part = 'headers') AS h USING (hub_partition, sequence_number)
