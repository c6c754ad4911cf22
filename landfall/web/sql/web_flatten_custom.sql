-- Each event's cells under the custom key list.
SELECT [coalesce(filled[json_key], 'No Value') FOR json_key IN json_keys] AS cells,
       body_text AS fullmsg
FROM event_rows, (
    SELECT list(json_key ORDER BY entry_id) AS json_keys
    FROM web_clean_names WHERE list_name = 'custom' AND is_kept
)
