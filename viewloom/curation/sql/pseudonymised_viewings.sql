SELECT sha256('demo-salt' || session_id) AS session_pseudonym,
    sha256('demo-salt' || user_id) AS user_pseudonym, age_band, user_age < 15 AS is_under_15,
    content_id, viewing_date, device_type, watch_duration_seconds
FROM {{ views }}
