-- Each listed key's column name, and whether it wins that name.
SELECT *, regexp_replace(regexp_replace(trim(json_key, ' '), '^_', ''), '[^0-9A-Za-z]', '_', 'g')
              AS column_name,
       entry_id = max(entry_id) OVER (PARTITION BY list_name, column_name)
           AND column_name <> 'fullmsg' AS is_kept
FROM web_columns
