-- The rows of each store by the deleted member who owns them, if one does.
WITH erased AS (
    SELECT row_key FROM last_log_rows WHERE target_table = 'member_image' AND NOT is_live
), marks AS (
    SELECT 'id ' || row_key AS mark, row_key FROM erased
    UNION
    SELECT 'hash ' || cells[3], row_key FROM log_rows SEMI JOIN erased USING (row_key)
    WHERE target_table = 'member_image' AND cells[3] NOT IN ('', 'NV', 'COL NOT IN SOURCE')
), images AS (
    SELECT image.* FROM active_images UNION ALL SELECT * FROM earlier_images
), stored AS (
    SELECT 'member_image' AS store, ['id ' || cells[1], 'hash ' || cells[3]] AS mentions
    FROM images WHERE target_table = 'member_image'
    UNION ALL
    SELECT 'claim_image', ['id ' || cells[3]] FROM images WHERE target_table = 'claim_image'
    UNION ALL
    SELECT unnest(['web_events', 'web_capture']), ['hash ' || filled['member_id_hash']]
    FROM event_rows
    UNION ALL
    SELECT 'web_capture', [NULL] FROM capture_rows WHERE hub = 'web' AND NOT readable
    UNION ALL
    SELECT 'cdc_capture', ['id ' || data['MEMBER_ID'], 'id ' || before['MEMBER_ID'],
                           'hash ' || data['MEMBER_HASH'], 'hash ' || before['MEMBER_HASH']]
    FROM envelope_rows
), owned AS (
    SELECT store, min(row_key) AS member_id
    FROM (SELECT store, row_number() OVER () AS row_no, unnest(mentions) AS mark FROM stored)
    LEFT JOIN marks USING (mark)
    GROUP BY store, row_no
)
SELECT store, member_id, count(*) AS rows_before, count(*) FILTER (member_id ISNULL) AS rows_after
FROM owned
GROUP BY ALL
