-- Volume, repeats and skew of each hour.
SELECT hub, slice_hour, count(*) AS row_count,
       count(DISTINCT (hub_partition, sequence_number)) AS message_count,
       sum(body_size)::BIGINT AS body_bytes, max(body_size) AS largest_body,
       count(*) FILTER (date_trunc('hour', enqueued) <> slice_hour) AS spilled_rows,
       list_max(map_values(histogram(hub_partition))) / count(*) AS top_partition_share
FROM capture_rows
WHERE slice_hour IS NOT NULL
GROUP BY ALL
