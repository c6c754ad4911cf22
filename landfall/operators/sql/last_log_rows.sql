-- Each key's last row in log order, deleted or not.
SELECT DISTINCT ON (target_table, row_key) * FROM log_rows ORDER BY log_no DESC
