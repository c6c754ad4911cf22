-- Changes per hour, table and operation.
SELECT date_trunc('hour', coalesce(committed, enqueued)) AS window_start, source_table, operation,
       count(*) AS row_count
FROM change_rows
WHERE window_start IS NOT NULL
GROUP BY ALL
