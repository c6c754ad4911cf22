-- Policy updates without a before image, completed from their predecessors.
WITH placed AS (
    SELECT DISTINCT ON (hub_partition, sequence_number) *,
           if(data_types['START_DATE'] IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              'number ' || try_cast(data['START_DATE'] AS DOUBLE),
              concat(data_types['START_DATE'], data['START_DATE'])) AS start
    FROM configured_changes
    WHERE source_table = 'core.policy' AND row_key <> 'COL NOT IN SOURCE'
      AND change_sequence <> '' AND map_contains(data, 'START_DATE')
), paired AS (
    SELECT DISTINCT ON (u.hub_partition, u.sequence_number)
           u.*, p.data_cells AS old_cells, p.start <> u.start AS moves
    FROM placed AS u
    JOIN placed AS p ON p.row_key = u.row_key AND p.change_sequence < u.change_sequence
    WHERE u.reason = 'no_before_image'
    ORDER BY p.change_sequence DESC, p.enqueued NULLS FIRST, p.hub_partition, p.sequence_number
)
SELECT cells[1] AS POLICY_ID, cells[2] AS PRODUCT_CODE, cells[3] AS POLICY_STATUS,
       cells[4] AS COVER_TYPE, cells[5] AS PREMIUM, cells[6] AS START_DATE, cells[7] AS END_DATE,
       cells[8] AS IN_ARREARS, cells[9] AS PREVIOUS_POLICY_ID, cells[10] AS BROKER_CODE, isDeleted,
       sequence_number::VARCHAR AS audit_eventhub_SequenceNumber,
       byte_offset AS audit_eventhub_Offset, enqueued_time_utc AS audit_eventhub_EnqueuedTimeUtc,
       operation AS audit_msg_operation, change_sequence AS audit_msg_changeSequence,
       commit_text AS audit_msg_timestamp, stream_position AS audit_msg_streamPosition,
       transaction_id AS audit_msg_transactionId
FROM (
    SELECT *, data_cells AS cells, 'false' AS isDeleted FROM paired
    UNION ALL
    SELECT *, old_cells, 'true' FROM paired WHERE moves
)
