-- The outcome of each web request.
SELECT request_id,
       CASE WHEN error IS NOT NULL THEN 'invalid' WHEN count(capture_path) = 0 THEN 'empty'
            ELSE 'loaded' END AS status,
       count(*) FILTER (readable) AS rows_written, count(*) FILTER (NOT readable) AS rows_rejected,
       (sum(rows_written) OVER (ORDER BY request_id))::BIGINT AS rows_after
FROM slice_resolve
JOIN load_requests USING (request_id)
LEFT JOIN requested_files USING (request_id)
LEFT JOIN capture_rows USING (hub, capture_path)
WHERE job_name = 'web'
GROUP BY request_id, error
