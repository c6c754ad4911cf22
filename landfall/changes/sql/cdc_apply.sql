-- The image rows of all policy changes.
SELECT cells[1] AS POLICY_ID, cells[2] AS PRODUCT_CODE, cells[3] AS POLICY_STATUS,
       cells[4] AS COVER_TYPE, cells[5] AS PREMIUM, cells[6] AS START_DATE, cells[7] AS END_DATE,
       cells[8] AS IN_ARREARS, cells[9] AS PREVIOUS_POLICY_ID, cells[10] AS BROKER_CODE,
       * EXCLUDE (target_table, cells)
FROM (SELECT image.* FROM active_images WHERE source_table = 'core.policy')
