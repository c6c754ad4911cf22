-- Each object as maps from its keys to their last values' texts and types.
WITH members AS (
    SELECT hub_partition, sequence_number, part, member.key, member.type,
           CASE WHEN member.type = 'DOUBLE' THEN member.value::DOUBLE END AS number,
           CASE WHEN abs(number) >= 1e7 OR (number <> 0 AND abs(number) < 0.001)
                THEN regexp_replace(printf('%.14E', number), '(\.\d+?)0*E\+?(-?)0*', '\1E\2')
                ELSE coalesce(number::VARCHAR, member.value ->> '$') END AS text
    FROM json_objects, json_each(object) AS member
    QUALIFY member.id = max(member.id)
        OVER (PARTITION BY hub_partition, sequence_number, part, member.key)
), maps AS (
    SELECT hub_partition, sequence_number, part,
           map_from_entries(list((key, text))) AS texts,
           map_from_entries(list((key, type))) AS types
    FROM members
    GROUP BY ALL
)
SELECT hub_partition, sequence_number, part, object,
       coalesce(texts, MAP {}) AS texts, coalesce(types, MAP {}) AS types
FROM json_objects LEFT JOIN maps USING (hub_partition, sequence_number, part)
