-- The readable rows of the web hub; `filled` maps keys to the texts of their non-empty values.
SELECT r.*, texts, types,
       map_from_entries([
           entry FOR entry IN map_entries(texts)
           IF entry.value <> ''
              AND (types[entry.key] = 'VARCHAR'
                   OR entry.value NOT IN ('0', '0.0', '-0.0', 'false', '[]', '{}'))
       ]) AS filled
FROM (SELECT * FROM capture_rows WHERE hub = 'web') AS r
JOIN (FROM json_members WHERE part = 'event') USING (hub_partition, sequence_number)
