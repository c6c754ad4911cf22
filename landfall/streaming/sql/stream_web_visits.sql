-- Each visitor's events, cut wherever more than thirty minutes pass.
WITH paused AS (
    SELECT *, enqueued - lag(enqueued) OVER (PARTITION BY ut_visitor_id ORDER BY arrival) AS pause
    FROM event_messages WHERE ut_visitor_id <> 'NV' AND enqueued IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY ut_visitor_id ORDER BY arrival) AS visit
    FROM paused
)
SELECT ut_visitor_id, min(enqueued) AS started_at, max(enqueued) AS ended_at,
       count(*) AS event_count
FROM numbered
GROUP BY ut_visitor_id, visit
