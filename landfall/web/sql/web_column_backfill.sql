-- The event table with three more columns.
SELECT event.*, fullmsg, coalesce(filled['ab.test'], 'NV') AS ab_test,
       coalesce(filled['_cmp.source'], 'NV') AS cmp_source,
       coalesce(filled['scroll_depth'], 'NV') AS scroll_depth
FROM flat_events
