-- Each record as text with the hub's audit fields.
SELECT hub, body_text AS body, r.body IS NOT NULL AND body_text IS NULL AS bad_encoding,
       sequence_number AS SequenceNumber, byte_offset AS "Offset",
       enqueued_time_utc AS EnqueuedTimeUtc
FROM capture_rows AS r
