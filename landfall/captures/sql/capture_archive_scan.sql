-- One slice of both hubs at each depth, per hub partition.
SELECT hub, slice_depth, hub_partition, count(DISTINCT capture_path) AS file_count,
       count(*) AS row_count, sum(body_size)::BIGINT AS body_bytes,
       min(sequence_number) AS first_sequence, max(sequence_number) AS last_sequence
FROM capture_rows, unnest(['hour', 'day', 'month', 'year']) AS depths(slice_depth)
WHERE date_trunc(slice_depth, folder_time) = date_trunc(slice_depth, TIMESTAMP '2024-01-31 10:00')
GROUP BY ALL
