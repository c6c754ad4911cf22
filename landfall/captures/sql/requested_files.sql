-- The files that each valid request reads.
SELECT request_id, hub, capture_path
FROM slice_resolve
JOIN load_requests USING (request_id)
JOIN (SELECT DISTINCT hub, capture_path FROM capture_rows) ON hub = job_name
WHERE regexp_full_match(capture_path, replace(regexp_escape(path_pattern), '\*', '[^/]*'))
