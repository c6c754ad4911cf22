-- Each readable web message once, with the standard columns that the reports use.
SELECT DISTINCT hub_partition, sequence_number, enqueued, slice_day,
       dense_rank() OVER (ORDER BY enqueued NULLS FIRST, hub_partition, sequence_number) AS arrival,
       coalesce(filled['ut.visitor_id'], 'NV') AS ut_visitor_id,
       coalesce(filled['ut.session_id'], 'NV') AS ut_session_id,
       coalesce(filled['ut.event'], 'NV') AS ut_event,
       coalesce(filled['page_name'], 'NV') AS page_name,
       coalesce(filled['page_type'], 'NV') AS page_type,
       coalesce(filled['channel'], 'NV') AS channel,
       coalesce(filled['logged_in_state'], 'NV') AS logged_in_state,
       coalesce(filled['dom.pathname'], 'NV') AS dom_pathname,
       coalesce(filled['dom.query_string'], 'NV') AS dom_query_string,
       coalesce(filled['cover_type'], 'NV') AS cover_type,
       coalesce(filled['cover_code'], 'NV') AS cover_code,
       coalesce(filled['member_id_hash'], 'NV') AS member_id_hash
FROM event_rows
