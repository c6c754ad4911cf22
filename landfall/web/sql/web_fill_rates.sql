-- Missing, empty and filled values per day and column.
SELECT slice_day, column_name, count(*) - count(types[json_key]) AS missing_count,
       count(types[json_key]) - count(filled[json_key]) AS empty_count,
       count(filled[json_key]) AS filled_count
FROM event_rows, (FROM web_clean_names WHERE list_name = 'standard' AND is_kept)
WHERE slice_day IS NOT NULL
GROUP BY ALL
