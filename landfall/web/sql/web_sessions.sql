-- One row per session.
SELECT ut_visitor_id, ut_session_id, min(enqueued) AS started_at, max(enqueued) AS ended_at,
       count(*) AS event_count, count(*) FILTER (ut_event = 'view') AS view_count,
       arg_min(page_name, arrival) AS entry_page, arg_max(page_name, arrival) AS exit_page,
       arg_min(channel, arrival) AS channel, bool_or(logged_in_state = 'true') AS logged_in
FROM session_events
GROUP BY ut_visitor_id, ut_session_id
