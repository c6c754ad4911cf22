-- The event table after the two days that fit it.
SELECT event.*, fullmsg FROM flat_events WHERE slice_day IN (DATE '2024-01-31', DATE '2024-02-01')
