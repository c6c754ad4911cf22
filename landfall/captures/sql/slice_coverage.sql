-- How many requests load each hour.
WITH hours AS (
    SELECT hub, slice_hour, count(*) AS row_count
    FROM capture_rows WHERE slice_hour IS NOT NULL GROUP BY ALL
), readers AS (
    SELECT DISTINCT hub, slice_hour, request_id
    FROM capture_rows JOIN requested_files USING (hub, capture_path)
)
SELECT hub, slice_hour, row_count, count(request_id) AS request_count,
       min(request_id) AS first_request_id,
       CASE request_count WHEN 0 THEN 'missed' WHEN 1 THEN 'once' ELSE 'repeated' END AS coverage
FROM hours LEFT JOIN readers USING (hub, slice_hour)
GROUP BY hub, slice_hour, row_count
