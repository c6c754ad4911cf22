-- Runs of absent sequence numbers.
SELECT hub, hub_partition, sequence_number + 1 AS gap_first,
       lead(sequence_number) OVER (PARTITION BY hub, hub_partition ORDER BY sequence_number) - 1
           AS gap_last,
       gap_last - gap_first + 1 AS missing_count
FROM capture_rows
QUALIFY missing_count > 0
