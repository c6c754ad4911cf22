-- Each policy's root, found by walking down from all roots; a cycle is never reached that way.
WITH RECURSIVE policies AS (
    SELECT row_key AS policy_id, cells[9] AS parent, is_live
    FROM last_log_rows WHERE target_table = 'policy_image'
), descent AS (
    SELECT policy_id, policy_id AS root_policy_id, 0::BIGINT AS generation
    FROM policies WHERE parent IS NULL OR parent NOT IN (SELECT policy_id FROM policies)
    UNION ALL
    SELECT policies.policy_id, root_policy_id, generation + 1
    FROM descent JOIN policies ON parent = descent.policy_id
)
SELECT policy_id, root_policy_id, generation, root_policy_id IS NULL AS has_cycle
FROM policies LEFT JOIN descent USING (policy_id)
WHERE is_live
