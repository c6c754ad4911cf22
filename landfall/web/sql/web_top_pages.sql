-- Each day's ten most viewed pages.
SELECT slice_day,
       row_number() OVER (PARTITION BY slice_day ORDER BY count(*) DESC, page) AS page_rank, page,
       count(*) AS view_count, count(DISTINCT nullif(ut_visitor_id, 'NV')) AS visitor_count
FROM (SELECT *, lower(trim(page_name, ' ')) AS page FROM event_messages)
WHERE ut_event = 'view' AND page_name <> 'NV' AND slice_day IS NOT NULL
GROUP BY slice_day, page
QUALIFY page_rank <= 10
