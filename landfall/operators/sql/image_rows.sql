-- The source-image rows that each version of the feeds makes.
WITH accepted AS (SELECT * FROM routed_rows WHERE target_table IS NOT NULL AND reason IS NULL)
SELECT version, source_table, capture_path, folder_time, slice_day, sent,
       {
           'target_table': target_table, 'cells': cells, 'isDeleted': deleted::VARCHAR,
           'audit_eventhub_SequenceNumber': sequence_number::VARCHAR,
           'audit_eventhub_Offset': byte_offset,
           'audit_eventhub_EnqueuedTimeUtc': enqueued_time_utc,
           'audit_msg_operation': operation, 'audit_msg_changeSequence': change_sequence,
           'audit_msg_timestamp': commit_text, 'audit_msg_streamPosition': stream_position,
           'audit_msg_transactionId': transaction_id
       } AS image, target_table, operation
FROM (
    SELECT *, data AS sent, data_cells AS cells, operation = 'DELETE' AS deleted FROM accepted
    UNION ALL
    SELECT *, before, before_cells, true FROM accepted WHERE moved
)
