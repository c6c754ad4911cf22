-- The launches that bring each table the hours that it should hold but does not.
WITH table_rows AS (
    SELECT 'cdc' AS hub, capture_path, slice_hour, target_table AS target,
           operation = 'REFRESH' AS reloads
    FROM configured_changes WHERE reason IS NULL
    UNION ALL
    SELECT hub, capture_path, slice_hour, 'web_events', false FROM capture_rows WHERE hub = 'web'
), hours AS (
    SELECT hub AS job_name, split(capture_path, '/')[1] AS hub_namespace,
           split(capture_path, '/')[2] AS hub_entity, target, slice_hour,
           count(*) AS row_count, bool_or(reloads) AS reloads, max(loaded_by) AS loaded_by
    FROM table_rows
    LEFT JOIN (
        SELECT hub, capture_path, max(request_id) AS loaded_by FROM requested_files GROUP BY ALL
    ) USING (hub, capture_path)
    WHERE slice_hour NOTNULL AND len(split(capture_path, '/')) = 9
      AND (hub = 'web' OR capture_path = lower(capture_path))
    GROUP BY ALL
), judged AS (
    SELECT *, max(slice_hour::DATE) FILTER (reloads) OVER t AS reload_day,
           max(slice_hour::DATE) OVER t AS last_day,
           (slice_hour < reload_day) IS NOT TRUE AS wanted,
           wanted AND (loaded_by ISNULL
                       OR (loaded_by < max(loaded_by) FILTER (reloads) OVER t) IS TRUE) AS missing
    FROM hours
    WINDOW t AS (PARTITION BY job_name, hub_namespace, hub_entity, target)
), choices AS (
    SELECT *, 'day' AS depth, 0 AS level,
           reload_day::TIMESTAMP AS start, last_day::TIMESTAMP AS stop
    FROM judged
    QUALIFY wanted AND bool_or(missing AND reloads)
        OVER (PARTITION BY job_name, hub_namespace, hub_entity, target)
    UNION ALL
    SELECT *, date_trunc(depth, slice_hour)::TIMESTAMP AS start, start
    FROM judged, unnest(['year', 'month', 'day', 'hour']) WITH ORDINALITY AS depths(depth, level)
    QUALIFY bool_and(missing)
        OVER (PARTITION BY job_name, hub_namespace, hub_entity, target, depth, start)
), launches AS (
    SELECT job_name, hub_namespace, hub_entity, start::VARCHAR AS slice_text, depth AS slice_depth,
           stop::VARCHAR AS last_slice_text, list(DISTINCT target ORDER BY target) AS targets,
           sum(row_count)::BIGINT AS row_count
    FROM (
        SELECT DISTINCT ON (job_name, hub_namespace, hub_entity, target, slice_hour) *
        FROM choices ORDER BY level
    )
    GROUP BY ALL
)
SELECT (SELECT coalesce(max(request_id), 0) FROM load_requests) + row_number() OVER (
           ORDER BY job_name, hub_namespace, hub_entity, slice_text, slice_depth, last_slice_text
       ) AS request_id, *
FROM launches
