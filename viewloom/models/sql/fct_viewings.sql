-- The five-way star join, spelled out.
SELECT md5(session_id) AS viewing_sk, user_sk AS user_fk, md5(content_id) AS content_fk,
    series_sk AS series_fk, date_sk AS date_fk, device_sk AS device_fk,
    view_duration_minutes, completion_rate, is_completed_view, start_timestamp, end_timestamp
FROM {{ viewing_enriched }} AS enriched
JOIN {{ dim_users }} AS users USING (user_id)
JOIN {{ base_contents }} AS contents USING (content_id)
JOIN {{ dim_series }} AS series USING (series_sk)
JOIN {{ dim_devices }} AS devices USING (device_type, os)
JOIN {{ dim_date }} AS calendar ON viewing_date = full_date
