-- Each policy's versions with their validity.
WITH steps AS (
    SELECT DISTINCT ON (row_key, change_sequence) * FROM policy_log
    WHERE committed IS NOT NULL AND change_sequence <> ''
    ORDER BY log_no DESC
), turns AS (
    SELECT * FROM steps
    QUALIFY NOT is_live OR cells IS DISTINCT FROM
        lag(if(is_live, cells, NULL)) OVER (PARTITION BY row_key ORDER BY change_sequence)
)
SELECT policy.*, count(*) FILTER (is_live) OVER in_order AS version_no, committed AS valid_from,
       lead(committed) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM turns
WINDOW in_order AS (PARTITION BY row_key ORDER BY change_sequence)
QUALIFY is_live
