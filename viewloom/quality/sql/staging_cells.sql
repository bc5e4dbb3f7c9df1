-- A row per value of the staging models.
SELECT 'stg_contents' AS model, *
FROM (SELECT content_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM raw_contents)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'stg_users' AS model, *
FROM (SELECT user_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM raw_users)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'stg_viewing_logs' AS model, *
FROM (SELECT session_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM raw_viewing_logs)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
UNION ALL
SELECT 'stg_social_mentions' AS model, *
FROM (SELECT mention_id::VARCHAR AS record_id, COLUMNS(*)::VARCHAR FROM raw_social_mentions)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE record_id)))
