-- The first type that fits all of a day's values of a column.
WITH cells AS (
    SELECT slice_day, column_name, filled[json_key] AS text,
           if(text IS NULL, 'VARCHAR', types[json_key]) AS type
    FROM event_rows, (FROM web_clean_names WHERE list_name = 'standard' AND is_kept)
    WHERE slice_day IS NOT NULL
), days AS (
    SELECT slice_day, column_name,
           CASE WHEN bool_and(type LIKE '%BIGINT' AND try_cast(text AS BIGINT) NOTNULL)
                THEN 'bigint'
                WHEN bool_and(type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                WHEN bool_and(type = 'BOOLEAN') THEN 'boolean'
                WHEN bool_and(type = 'ARRAY') THEN 'array'
                WHEN bool_and(type = 'OBJECT') THEN 'struct' ELSE 'string' END AS inferred_type
    FROM cells GROUP BY ALL
)
SELECT *, inferred_type <> arg_min(inferred_type, slice_day) OVER (PARTITION BY column_name)
              AS differs_from_first
FROM days
