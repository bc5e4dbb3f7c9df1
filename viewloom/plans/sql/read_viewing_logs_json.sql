SELECT j ->> 'session_id' AS session_id, j ->> 'user_id' AS user_id, j ->> 'content_id' AS content_id,
    times[1] AS start_timestamp, times[2] AS end_timestamp,
    TRY_CAST(j ->> 'watch_duration_seconds' AS DOUBLE) AS watch_duration_seconds,
    j ->> 'device_type' AS device_type, j ->> 'os' AS os, ingestion_date
FROM {{ json_records }}
WHERE file_name = 'viewing_logs.json'
    AND coalesce(json_type(j, 'watch_duration_seconds'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    -- DuckDB reads NaN and Infinity, which are not JSON.
    AND coalesce(isfinite(watch_duration_seconds), true)
