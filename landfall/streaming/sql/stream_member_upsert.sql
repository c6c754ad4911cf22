-- The live last row of each member.
SELECT cells[1] AS member_id, cells[2] AS policy_id, cells[3] AS member_hash, cells[4] AS full_name,
       cells[5] AS birth_date, cells[6] AS home_address, cells[7] AS contact_prefs, change_sequence
FROM last_log_rows
WHERE target_table = 'member_image' AND is_live
