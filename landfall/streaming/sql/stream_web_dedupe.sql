-- Each readable body once.
SELECT DISTINCT fullmsg, event.ut_visitor_id, event.ut_session_id, event.event_name, event.page_name
FROM flat_events
