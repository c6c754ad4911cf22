-- The keys that the standard list lacks.
SELECT json_key, count(*) AS row_count, count(filled[json_key]) AS filled_count,
       min(enqueued) AS first_seen, max(enqueued) AS last_seen
FROM (SELECT *, unnest(map_keys(texts)) AS json_key FROM event_rows)
WHERE json_key NOT IN (SELECT json_key FROM web_columns WHERE list_name = 'standard')
GROUP BY ALL
