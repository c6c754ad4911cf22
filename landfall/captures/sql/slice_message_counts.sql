-- The size of each valid request.
SELECT request_id, count(DISTINCT capture_path) AS file_count, count(capture_path) AS row_count,
       coalesce(sum(body_size), 0)::BIGINT AS body_bytes, row_count = 0 AS is_empty
FROM slice_resolve
LEFT JOIN requested_files USING (request_id)
LEFT JOIN capture_rows USING (hub, capture_path)
WHERE error IS NULL
GROUP BY request_id
