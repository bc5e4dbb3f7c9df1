-- A row per value of the base models and the enriched sessions.
SELECT 'base_contents' AS model, *
FROM (SELECT content_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ base_contents }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'base_users' AS model, *
FROM (SELECT user_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ base_users }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'base_viewing_logs' AS model, *
FROM (SELECT session_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ base_viewing_logs }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'base_social_media' AS model, *
FROM (SELECT mention_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ base_social_media }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'viewing_enriched' AS model, *
FROM (SELECT session_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM {{ viewing_enriched }})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
