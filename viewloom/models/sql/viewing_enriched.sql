SELECT session_id, user_id, content_id,
    md5(coalesce(series_name, '_dbt_utils_surrogate_key_null_')) AS series_sk,
    watch_duration_seconds, duration_minutes AS total_duration_minutes,
    watch_duration_seconds / 60 AS view_duration_minutes,
    if(duration_minutes > 0, watch_duration_seconds / (duration_minutes::DOUBLE * 60), 0) AS completion_rate,
    coalesce(completion_rate >= 0.9::DOUBLE, false) AS is_completed_view,
    start_timestamp, end_timestamp, make_timestamp(epoch_us(start_timestamp))::DATE AS viewing_date,
    device_type, os, country AS user_country, age AS user_age, registration_date,
    title, series_name, genre, target_age_group, production_type, release_date, duration_minutes
FROM {{ base_viewing_logs }} AS sessions
JOIN {{ base_users }} AS users USING (user_id)
JOIN {{ base_contents }} AS contents USING (content_id)
