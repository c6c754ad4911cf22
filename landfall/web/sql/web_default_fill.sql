-- All readable events in the standard columns.
SELECT event.*, fullmsg FROM flat_events
