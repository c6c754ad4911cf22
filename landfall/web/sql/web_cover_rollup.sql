-- Interest in covers at three grains.
SELECT CASE grouping(cover_type, cover_code) WHEN 0 THEN 'code' WHEN 1 THEN 'type' ELSE 'all' END
           AS grain,
       cover_type, cover_code, count(*) AS event_count,
       count(*) FILTER (page_type = 'quote') AS quote_count,
       count(DISTINCT nullif(ut_visitor_id, 'NV')) AS visitor_count
FROM (FROM event_messages WHERE cover_code <> 'NV')
GROUP BY ROLLUP (cover_type, cover_code)
HAVING count(*) > 0
