-- Each table under the active and under the proposed feeds.
WITH outcomes AS (
    SELECT version, source_table, target_table, count(*) AS changes, count(reason) AS rejects,
           count(target_table) FILTER (reason IS NULL) + count(*) FILTER (moved) AS rows
    FROM routed_rows
    WHERE source_table IS NOT NULL AND operation IS NOT NULL
    GROUP BY ALL
)
SELECT source_table, a.changes AS change_rows, a.target_table AS old_target,
       p.target_table AS new_target, a.rows AS old_rows, p.rows AS new_rows,
       a.rejects AS old_rejects, p.rejects AS new_rejects
FROM outcomes AS a JOIN outcomes AS p USING (source_table)
WHERE a.version = 'active' AND p.version = 'proposed'
