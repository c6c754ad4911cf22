-- Each new claim with its policy's state at its commit time.
WITH claims AS (
    SELECT hub_partition, sequence_number, data_cells[1] AS claim_id, data_cells[2] AS policy_id,
           committed AS commit_time
    FROM configured_changes WHERE source_table = 'claims.claim' AND operation = 'INSERT'
)
SELECT DISTINCT ON (hub_partition, sequence_number)
       claims.*, coalesce(is_live, false) AS policy_found,
       if(is_live, cells[2], NULL) AS product_code, if(is_live, cells[3], NULL) AS policy_status,
       if(is_live, cells[5], NULL) AS premium
FROM claims LEFT JOIN policy_log ON row_key = policy_id AND committed <= commit_time
ORDER BY log_no DESC
