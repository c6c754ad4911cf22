-- The flat objects of each message: a web event, or a change's two images and its headers.
WITH bodies AS (
    SELECT DISTINCT hub, hub_partition, sequence_number, body_text FROM capture_rows WHERE readable
), messages AS (
    SELECT hub_partition, sequence_number, arg_max_null(top.value, top.id) AS message
    FROM (SELECT * FROM bodies WHERE hub = 'cdc'), json_each(body_text) AS top
    WHERE top.key = 'message'
    GROUP BY ALL
)
SELECT hub_partition, sequence_number, part.key AS part, arg_max_null(part.value, part.id) AS object
FROM messages, json_each(message) AS part
WHERE part.key IN ('data', 'beforeData', 'headers')
GROUP BY ALL
HAVING json_type(object) = 'OBJECT'
UNION ALL
SELECT hub_partition, sequence_number, 'event', body_text::JSON FROM bodies WHERE hub = 'web'
