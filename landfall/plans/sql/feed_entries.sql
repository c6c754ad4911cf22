-- The entries of the active and the proposed feed file.
WITH entries AS (
    SELECT CASE file_name WHEN 'feeds_v1.json' THEN 'active' ELSE 'proposed' END AS version,
           entry.key::BIGINT AS feed_no, entry.value -> 'feed' AS feed
    FROM (FROM feed_files WHERE file_name IN ('feeds_v1.json', 'feeds_v2.json')),
         json_each(file_text, '$.feedList') AS entry
)
SELECT version, feed_no, lower(feed ->> 'sourceTableName') AS source_table,
       feed ->> 'targetSourceImageTable' AS target_table,
       feed ->> '$.schema[*].columnName' AS configured,
       CASE WHEN (feed ->> 'isBusinessDateUpdatePossible') = 'true'
            THEN configured[list_position(feed ->> '$.schema[*].isBusinessDate', 'true')]
       END AS business_date,
       feed_no = min(feed_no) OVER (PARTITION BY version, source_table) AS is_used
FROM entries
