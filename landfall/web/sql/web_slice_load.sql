-- The event table after one day is loaded.
SELECT event.*, fullmsg FROM flat_events WHERE slice_day = DATE '2024-01-31'
