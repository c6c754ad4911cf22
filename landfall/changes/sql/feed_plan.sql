-- The compiled entries of the active feed file.
SELECT feed_no, source_table, target_table,
       configured || [
           'isDeleted', 'audit_eventhub_SequenceNumber', 'audit_eventhub_Offset',
           'audit_eventhub_EnqueuedTimeUtc', 'audit_msg_operation', 'audit_msg_changeSequence',
           'audit_msg_timestamp', 'audit_msg_streamPosition', 'audit_msg_transactionId'
       ] AS column_names,
       business_date, is_used
FROM feed_entries
WHERE version = 'active'
