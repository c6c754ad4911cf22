-- The event table after slices and then a stream: every readable row once.
SELECT event.*, fullmsg FROM flat_events
