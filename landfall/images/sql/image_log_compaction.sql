-- The policy log's last row of each key and business date, and all its keyless rows.
SELECT * FROM (FROM policy_image UNION ALL FROM cdc_apply)
QUALIFY coalesce(policy_id, 'COL NOT IN SOURCE') = 'COL NOT IN SOURCE' OR row_number() OVER (
    PARTITION BY policy_id, start_date
    ORDER BY [coalesce('=' || value, '') FOR value IN [
        audit_msg_changesequence, (isdeleted <> 'true')::TEXT, product_code, policy_status,
        cover_type, premium, end_date, in_arrears, previous_policy_id, broker_code,
        audit_msg_timestamp, isdeleted, audit_eventhub_sequencenumber, audit_eventhub_offset,
        audit_eventhub_enqueuedtimeutc, audit_msg_operation, audit_msg_streamposition,
        audit_msg_transactionid
    ]] DESC
) = 1
