-- What three targets hold before the captures begin, in the form of image rows.
SELECT 'policy_image' AS target_table,
       [policy_id, product_code, policy_status, cover_type, premium, start_date, end_date,
        in_arrears, previous_policy_id, broker_code] AS cells, isdeleted, COLUMNS('^audit_')
FROM policy_image
UNION ALL
SELECT 'member_image',
       [member_id, policy_id, member_hash, full_name, birth_date, home_address, contact_prefs],
       isdeleted, COLUMNS('^audit_')
FROM member_image
UNION ALL
SELECT 'provider_image', [provider_id, provider_name, specialty, region_code, is_active],
       isdeleted, COLUMNS('^audit_')
FROM provider_image
