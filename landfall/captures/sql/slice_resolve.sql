-- Each request's error, or its path pattern, partition key and date folder.
WITH timed AS (
    SELECT *, hub_namespace || '/' || hub_entity AS location,
           CASE WHEN regexp_full_match(slice_text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                THEN try_strptime(slice_text, '%Y-%m-%d %H:%M:%S') END AS slice_time,
           CASE slice_depth WHEN 'hour' THEN 4 WHEN 'day' THEN 3 WHEN 'month' THEN 2
                WHEN 'year' THEN 1 END AS levels
    FROM load_requests
)
SELECT request_id,
       CASE WHEN coalesce(year(slice_time), 0) = 0 THEN 'bad_slice'
            WHEN levels IS NULL THEN 'bad_depth'
            WHEN coalesce(hub_namespace, '') = '' OR coalesce(hub_entity, '') = ''
            THEN 'bad_location' END AS error,
       CASE WHEN error IS NULL THEN if(job_name = 'cdc', lower(location), location)
            || '/*/' || strftime(slice_time, '%Y/%m/%d/%H')[:1 + 3 * levels]
            || repeat('/*', 6 - levels) END AS path_pattern,
       CASE WHEN error IS NULL THEN regexp_replace(slice_text, '\D', '', 'g') END AS partition_key,
       CASE WHEN error IS NULL THEN strftime(slice_time, '%Y/%m/%d/%H') END AS date_dir
FROM timed
