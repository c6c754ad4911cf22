-- The unreadable rows of the web hub.
SELECT hub_partition, sequence_number, capture_path, body,
       CASE WHEN body IS NULL THEN 'null_body' WHEN body_text IS NULL THEN 'bad_encoding'
            WHEN json_valid(body_text) THEN 'not_object' ELSE 'bad_json' END AS reason
FROM capture_rows
WHERE hub = 'web' AND NOT readable
