WITH early AS (
    SELECT CASE WHEN ingestion_date < max(ingestion_date) OVER () THEN 'old_delivery'
        WHEN session_id IS NULL THEN 'no_session_id'
        WHEN watch_duration_seconds > 0 AND NOT isnan(watch_duration_seconds) THEN 'superseded'
        ELSE 'bad_duration' END AS outcome
    FROM raw_viewing_logs
), kept AS (
    SELECT CASE WHEN NOT user_known THEN 'unknown_user'
        WHEN NOT content_known THEN 'unknown_content'
        WHEN device_type IS NULL OR os IS NULL THEN 'no_device'
        WHEN start_timestamp >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
            AND start_timestamp < TIMESTAMPTZ '2030-12-31 00:00:00+00' THEN 'loaded'
        ELSE 'outside_calendar' END AS outcome
    FROM {{ viewing_enriched_keep_orphans }}
), entries AS (
    SELECT outcome, 1 AS n FROM early
    UNION ALL SELECT outcome, 1 FROM kept
    UNION ALL SELECT 'superseded', -1 FROM kept
    UNION ALL SELECT unnest(['old_delivery', 'no_session_id', 'bad_duration', 'superseded',
        'unknown_user', 'unknown_content', 'no_device', 'outside_calendar', 'loaded']), 0
)
SELECT outcome, sum(n)::BIGINT AS row_count FROM entries GROUP BY ALL
