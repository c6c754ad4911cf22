-- Moves from each viewed page to the next.
SELECT from_path, to_path, count(*) AS transition_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_path) AS share
FROM (
    SELECT dom_pathname AS from_path,
           lead(dom_pathname, 1, '(exit)')
               OVER (PARTITION BY ut_visitor_id, ut_session_id ORDER BY arrival) AS to_path
    FROM session_events WHERE ut_event = 'view' AND dom_pathname <> 'NV'
)
GROUP BY from_path, to_path
