SELECT session_id, sessions.user_id, sessions.content_id, start_timestamp, watch_duration_seconds,
    sessions.ingestion_date, users.user_id IS NOT NULL AND contents.content_id IS NOT NULL AS is_matched,
    country AS user_country, series_name,
    CASE WHEN duration_minutes > 0 THEN watch_duration_seconds / (duration_minutes::DOUBLE * 60)
        WHEN contents.content_id IS NOT NULL THEN 0 END AS completion_rate
FROM {{ latest_sessions }} AS sessions
LEFT JOIN {{ base_users }} AS users ON users.user_id = sessions.user_id
LEFT JOIN {{ base_contents }} AS contents ON contents.content_id = sessions.content_id
