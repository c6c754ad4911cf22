-- The updates of all feeds that lack a before image, completed from their predecessors.
WITH placed AS (
    SELECT DISTINCT ON (hub_partition, sequence_number) *,
           if(data_types[business_date] IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              'number ' || try_cast(data[business_date] AS DOUBLE),
              concat(data_types[business_date], data[business_date])) AS typed_date
    FROM configured_changes
    WHERE row_key <> 'COL NOT IN SOURCE' AND change_sequence <> ''
      AND map_contains(data, business_date)
), paired AS (
    SELECT DISTINCT ON (u.hub_partition, u.sequence_number)
           u.*, p.data_cells AS old_cells, p.typed_date <> u.typed_date AS moves
    FROM placed AS u JOIN placed AS p USING (source_table, row_key)
    WHERE u.reason = 'no_before_image' AND p.change_sequence < u.change_sequence
    ORDER BY p.change_sequence DESC, p.enqueued NULLS FIRST, p.hub_partition, p.sequence_number
)
SELECT target_table, cells, isDeleted, sequence_number::VARCHAR AS audit_eventhub_SequenceNumber,
       byte_offset AS audit_eventhub_Offset, enqueued_time_utc AS audit_eventhub_EnqueuedTimeUtc,
       operation AS audit_msg_operation, change_sequence AS audit_msg_changeSequence,
       commit_text AS audit_msg_timestamp, stream_position AS audit_msg_streamPosition,
       transaction_id AS audit_msg_transactionId
FROM (
    SELECT *, data_cells AS cells, 'false' AS isDeleted FROM paired
    UNION ALL
    SELECT *, old_cells, 'true' FROM paired WHERE moves
)
