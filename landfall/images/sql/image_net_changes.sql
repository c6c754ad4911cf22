-- The keys whose state differs between two midnights.
WITH moments AS (
    SELECT DISTINCT ON (target_table, row_key, moment) *
    FROM log_rows, unnest([TIMESTAMP '2024-01-31', TIMESTAMP '2024-02-01']) AS midnights(moment)
    WHERE committed <= moment AND target_table IN ('policy_image', 'member_image', 'claim_image')
    ORDER BY log_no DESC
), compared AS (
    SELECT target_table, row_key, any_value(cells) FILTER (month(moment) = 1) AS old_cells,
           any_value(cells) FILTER (month(moment) = 2) AS new_cells
    FROM moments WHERE is_live GROUP BY ALL
)
SELECT target_table, row_key,
       CASE WHEN old_cells IS NULL THEN 'insert' WHEN new_cells IS NULL THEN 'delete'
            ELSE 'update' END AS net_change, old_cells, new_cells
FROM compared
WHERE old_cells IS DISTINCT FROM new_cells
