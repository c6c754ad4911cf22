-- The messages that belong to a session.
SELECT * FROM event_messages
WHERE ut_visitor_id <> 'NV' AND ut_session_id <> 'NV' AND enqueued IS NOT NULL
