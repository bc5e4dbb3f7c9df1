-- Every usable log row with cleaned values, repeats included.
WITH trimmed AS (
    SELECT
        regexp_replace(
            COLUMNS(['session_id', 'user_id', 'content_id', 'device_type', 'os']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        start_timestamp, end_timestamp, watch_duration_seconds, ingestion_date
    FROM raw_viewing_logs
    WHERE session_id IS NOT NULL AND watch_duration_seconds > 0 AND NOT isnan(watch_duration_seconds)
)
SELECT session_id, user_id, content_id, start_timestamp, end_timestamp,
    TRY_CAST(round(watch_duration_seconds) AS BIGINT) AS watch_duration_seconds,
    lower(device_type) AS device_type, lower(os) AS os, ingestion_date
FROM trimmed
