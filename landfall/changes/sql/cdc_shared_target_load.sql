-- The payment target after three months are loaded in order.
WITH loaded AS (
    SELECT image.*, date_trunc('month', slice_day) AS month FROM active_images
    WHERE target_table = 'payment_image' AND slice_day BETWEEN '2023-12-01' AND '2024-02-29'
    QUALIFY month >= coalesce(max(month) FILTER (operation = 'REFRESH') OVER (), month)
)
SELECT cells[1] AS payment_id, cells[2] AS policy_id, cells[3] AS paid_date, cells[4] AS amount,
       cells[5] AS pay_method, isDeleted AS isdeleted,
       audit_eventhub_SequenceNumber AS audit_eventhub_sequencenumber,
       audit_eventhub_Offset AS audit_eventhub_offset,
       audit_eventhub_EnqueuedTimeUtc AS audit_eventhub_enqueuedtimeutc, audit_msg_operation,
       audit_msg_changeSequence AS audit_msg_changesequence, audit_msg_timestamp,
       audit_msg_streamPosition AS audit_msg_streamposition,
       audit_msg_transactionId AS audit_msg_transactionid
FROM loaded
