-- Each change message's time from commit to the hub.
SELECT DISTINCT hub_partition, sequence_number, source_table, committed,
       epoch_ms(enqueued) - epoch_ms(committed) AS lag_ms
FROM change_rows
WHERE lag_ms IS NOT NULL
