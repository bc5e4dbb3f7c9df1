SELECT session_id, sessions.user_id, sessions.content_id, start_timestamp, watch_duration_seconds,
    device_type, os,
    users.user_id IS NOT NULL AS user_known, contents.content_id IS NOT NULL AS content_known,
    country, age, genre, production_type, duration_minutes AS content_duration_minutes,
    watch_duration_seconds / (nullif(duration_minutes, 0)::DOUBLE * 60) AS completion_rate,
    coalesce(completion_rate >= 0.9::DOUBLE, false) AS is_completed_view
FROM {{ base_viewing_logs }} AS sessions
LEFT JOIN {{ base_users }} AS users ON users.user_id = sessions.user_id
LEFT JOIN {{ base_contents }} AS contents ON contents.content_id = sessions.content_id
