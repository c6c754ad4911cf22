-- What compaction reads and keeps of each day.
SELECT hub, slice_day, count(DISTINCT capture_path) AS source_files,
       sum(copies)::BIGINT AS source_rows, count(*) AS kept_rows,
       sum(body_size)::BIGINT AS kept_bytes
FROM (
    SELECT hub, hub_partition, sequence_number, slice_day, capture_path, body_size,
           count(*) AS copies
    FROM capture_rows WHERE slice_day IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
