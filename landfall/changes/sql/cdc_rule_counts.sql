-- The changes under each rule, and the rows that the rule makes of them.
WITH ruled AS (
    SELECT source_table,
           coalesce(reason, CASE operation
               WHEN 'INSERT' THEN 'insert' WHEN 'DELETE' THEN 'delete' WHEN 'REFRESH' THEN 'refresh'
               WHEN 'UPDATE' THEN CASE WHEN moved THEN 'update_moved'
                                       WHEN compares THEN 'update_same_date'
                                       ELSE 'update_undated' END
               ELSE 'other_operation' END) AS rule,
           count(*) AS change_rows
    FROM configured_changes
    GROUP BY ALL
)
SELECT *, if(rule = 'delete' OR starts_with(rule, 'no_'), 0, change_rows) AS live_rows,
       if(rule IN ('delete', 'update_moved'), change_rows, 0) AS deleted_rows
FROM ruled
