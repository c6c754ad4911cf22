-- Every row of the change hub twice: as the active feeds route it, and as the proposed ones do.
SELECT *,
       operation = 'UPDATE' AND business_date IS NOT NULL AS compares,
       CASE WHEN body IS NOT NULL AND body_text IS NULL THEN 'bad_encoding'
            WHEN source_table IS NULL THEN 'no_table'
            WHEN operation IS NULL THEN 'no_operation'
            WHEN compares AND before IS NULL THEN 'no_before_image'
            WHEN compares AND (data_types[business_date] IS NULL
                               OR before_types[business_date] IS NULL) THEN 'no_business_date'
       END AS reason,
       reason IS NULL AND compares AND CASE
           WHEN data_types[business_date] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                AND before_types[business_date] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN data[business_date]::DOUBLE <> before[business_date]::DOUBLE
           ELSE data_types[business_date] <> before_types[business_date]
                OR data[business_date] IS DISTINCT FROM before[business_date] END AS moved,
       [if(map_contains(data, name), data[name], 'COL NOT IN SOURCE') FOR name IN configured]
           AS data_cells,
       [if(map_contains(before, name), before[name], 'COL NOT IN SOURCE') FOR name IN configured]
           AS before_cells,
       data_cells[1] AS row_key
FROM (SELECT *, unnest(['active', 'proposed']) AS version FROM envelope_rows)
LEFT JOIN (FROM feed_entries WHERE is_used) USING (version, source_table)
