-- The image rows of all member changes.
SELECT cells[1] AS MEMBER_ID, cells[2] AS POLICY_ID, cells[3] AS MEMBER_HASH, cells[4] AS FULL_NAME,
       cells[5] AS BIRTH_DATE, cells[6] AS HOME_ADDRESS, cells[7] AS CONTACT_PREFS,
       * EXCLUDE (target_table, cells)
FROM (SELECT image.* FROM active_images WHERE source_table = 'core.member')
