-- Each delivery of the viewing logs, cleaned by itself.
SELECT * FROM {{ clean_log_rows }}
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, session_id
    ORDER BY start_timestamp DESC NULLS LAST, user_id, content_id, end_timestamp,
        watch_duration_seconds, device_type, os) = 1
