-- The claim log with typed columns.
WITH claims AS (
    SELECT image.*, [nullif(cell, 'COL NOT IN SOURCE') FOR cell IN image.cells] AS sent,
           [if(regexp_full_match(cell, '-?\d{1,18}'), cell::BIGINT, NULL) FOR cell IN image.cells]
               AS integers
    FROM active_images WHERE target_table = 'claim_image'
)
SELECT integers[1] AS claim_id, integers[2] AS policy_id, integers[4] AS provider_id,
       if(regexp_full_match(cells[5], '\d{4}-\d\d-\d\d'), try_cast(cells[5] AS DATE), NULL)
           AS service_date,
       if(regexp_full_match(cells[7], '-?\d{1,9}(\.\d+)?'), cells[7]::DECIMAL(12, 2), NULL)
           AS amount,
       isDeleted = 'true' AS is_deleted, audit_msg_changeSequence AS change_sequence,
       list_where(['claim_id', 'policy_id', 'provider_id', 'service_date', 'amount'], [
           sent[1] NOTNULL AND claim_id ISNULL, sent[2] NOTNULL AND policy_id ISNULL,
           sent[4] NOTNULL AND provider_id ISNULL, sent[5] NOTNULL AND service_date ISNULL,
           sent[7] NOTNULL AND amount ISNULL
       ]) AS failed_columns
FROM claims
