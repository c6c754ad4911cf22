-- The rows of both hubs with their times and their body as text.
SELECT *, date_trunc('hour', folder_time) AS slice_hour, folder_time::DATE AS slice_day,
       coalesce(CASE WHEN json_valid(body_text) THEN json_type(body_text) = 'OBJECT' END, false)
           AS readable
FROM (
    SELECT *, try(decode(body)) AS body_text, coalesce(octet_length(body), 0) AS body_size,
           try_strptime(enqueued_time_utc, '%-m/%-d/%Y %-I:%M:%S %p') AS enqueued,
           try_strptime(regexp_extract(capture_path, '(?:^|/)(\d{4}(?:/\d\d){5})$', 1),
                        '%Y/%m/%d/%H/%M/%S') AS folder_time
    FROM (SELECT 'cdc' AS hub, * FROM cdc_capture UNION ALL SELECT 'web', * FROM web_capture)
)
