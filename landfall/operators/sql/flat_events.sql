-- The readable rows of the web hub, with the standard event table's row as `event`.
WITH cells AS (
    SELECT hub_partition, sequence_number,
           json_group_object(column_name, coalesce(filled[json_key], 'NV')) AS cells
    FROM (SELECT DISTINCT ON (hub_partition, sequence_number) * FROM event_rows),
         (FROM web_clean_names WHERE list_name = 'standard' AND is_kept)
    GROUP BY ALL
)
SELECT hub_partition, sequence_number, enqueued, folder_time, slice_day, filled,
       body_text AS fullmsg,
       cells::STRUCT(
           event_action TEXT, event_category TEXT, event_label TEXT, event_name TEXT,
           meta_viewport TEXT, meta_format_detection TEXT, meta_description TEXT,
           meta_application_name TEXT, meta_msapplication_TileColor TEXT,
           meta_msapplication_TileImage TEXT, dom_referrer TEXT, dom_title TEXT, dom_domain TEXT,
           dom_query_string TEXT, dom_hash TEXT, dom_url TEXT, dom_pathname TEXT,
           dom_viewport_height TEXT, dom_viewport_width TEXT, ut_domain TEXT, ut_version TEXT,
           ut_event TEXT, ut_session_id TEXT, ut_account TEXT, ut_profile TEXT, ut_env TEXT,
           ut_visitor_id TEXT, page_name_hier TEXT, page_name TEXT, page_type TEXT,
           user_agent TEXT, ancilliary_cover_level TEXT, ancilliary_product_description TEXT,
           ancilliary_product_id TEXT, hospital_cover_level TEXT,
           hospital_product_description TEXT, hospital_product_id TEXT, cover_code TEXT,
           cover_description TEXT, cover_type TEXT, member_id_hash TEXT, suffix_id TEXT,
           logged_in_state TEXT, channel TEXT, site_server TEXT, pre_start TEXT, arrears_flag TEXT
       ) AS event
FROM event_rows JOIN cells USING (hub_partition, sequence_number)
