-- Sessions whose page types, written in order, contain the funnel's steps.
WITH trails AS (
    SELECT arg_min(channel, arrival) AS channel,
           string_agg(list_position(['product', 'quote', 'join', 'confirm'], page_type), ''
                      ORDER BY arrival) AS trail
    FROM session_events
    GROUP BY ut_visitor_id, ut_session_id
)
SELECT channel, count(*) AS session_count, count(*) FILTER (trail LIKE '%1%') AS reached_product,
       count(*) FILTER (trail LIKE '%1%2%') AS reached_quote,
       count(*) FILTER (trail LIKE '%1%2%3%') AS reached_join,
       count(*) FILTER (trail LIKE '%1%2%3%4%') AS reached_confirm
FROM trails
GROUP BY channel
