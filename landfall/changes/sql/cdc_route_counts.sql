-- What each target would get from the whole archive as one slice.
SELECT target_table, count(*) AS change_rows, count(*) + count(*) FILTER (moved) AS image_rows,
       if(bool_or(operation = 'REFRESH'), 'overwrite', 'append') AS write_mode
FROM configured_changes
WHERE reason IS NULL
GROUP BY ALL
