WITH sessions AS (
    SELECT *, '_dbt_utils_surrogate_key_null_' AS absent, watch_duration_seconds::HUGEINT AS watched,
        nullif(content_duration_minutes, 0)::HUGEINT * 60 AS length
    FROM {{ viewing_enriched_keep_orphans }}
)
SELECT md5(session_id || '-' || coalesce(user_id, absent)) AS viewing_sk, session_id,
    md5(coalesce(user_id, absent)) AS user_fk, md5(coalesce(content_id, absent)) AS content_fk,
    strftime(make_timestamp(epoch_us(start_timestamp)), '%Y%m%d')::BIGINT AS date_fk,
    md5(coalesce(device_type, absent) || '-' || coalesce(os, absent)) AS device_fk,
    ((watched * 200 + 60) // 120) / 100 AS view_duration_minutes,
    sign(length) * ((watched * 2000 + abs(length)) // (2 * abs(length))) / 1000 AS completion_rate,
    is_completed_view
FROM sessions
