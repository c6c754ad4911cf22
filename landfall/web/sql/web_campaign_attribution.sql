-- Each session's first sign-up with its visitor's last campaign.
WITH sign_ups AS (
    SELECT ut_visitor_id, ut_session_id, min(arrival) AS arrival, min(enqueued) AS converted_at
    FROM session_events WHERE page_type = 'confirm' GROUP BY ALL
), touches AS (
    SELECT ut_visitor_id, arrival, enqueued AS touched_at,
           [piece FOR piece IN split(dom_query_string, '&') IF piece LIKE 'cmp=%'][1][5:]
               AS campaign
    FROM session_events WHERE campaign <> ''
)
SELECT ut_visitor_id, ut_session_id, converted_at, campaign, touched_at
FROM sign_ups ASOF LEFT JOIN touches USING (ut_visitor_id, arrival)
