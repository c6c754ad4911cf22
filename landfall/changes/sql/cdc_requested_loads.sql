-- Each request's writes, with the running size of the target since its last overwrite.
WITH writes AS (
    SELECT request_id, target_table, bool_or(operation = 'REFRESH') AS overwrites,
           count(*) AS rows_written,
           sum(overwrites::INT) OVER (PARTITION BY target_table ORDER BY request_id) AS era
    FROM active_images JOIN (FROM requested_files WHERE hub = 'cdc') USING (capture_path)
    GROUP BY request_id, target_table
)
SELECT request_id, target_table, if(overwrites, 'overwrite', 'append') AS write_mode, rows_written,
       (sum(rows_written) OVER (PARTITION BY target_table, era ORDER BY request_id)
        + if(era = 0, coalesce(held, 0), 0))::BIGINT AS rows_after
FROM writes
LEFT JOIN (SELECT target_table, count(*) AS held FROM earlier_images GROUP BY ALL)
    USING (target_table)
