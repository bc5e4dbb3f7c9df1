-- A row per value of the star schema.
SELECT 'dim_users' AS model, *
FROM (SELECT user_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ dim_users }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'dim_content' AS model, *
FROM (SELECT content_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ dim_content }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'dim_series' AS model, *
FROM (SELECT series_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ dim_series }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'dim_devices' AS model, *
FROM (SELECT device_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ dim_devices }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'dim_date' AS model, *
FROM (SELECT date_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ dim_date }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'fct_viewings' AS model, *
FROM (SELECT viewing_sk::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ fct_viewings }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
