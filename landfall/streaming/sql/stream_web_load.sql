-- The event table at the end of the stream.
SELECT event.*, fullmsg FROM flat_events
