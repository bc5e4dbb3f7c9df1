WITH repaired AS (
    SELECT *, greatest(30, coalesce(watch_duration_seconds, 0)) AS watch_seconds,
        epoch_us(start_timestamp) + watch_seconds::HUGEINT * 1000000 AS end_micros,
        CASE WHEN end_micros < 253402300800000000 THEN make_timestamptz(end_micros::BIGINT) END
            AS computed_end
    FROM {{ base_viewing_logs }}
)
SELECT session_id, watch_seconds, coalesce(watch_duration_seconds < 30, true) AS was_raised, computed_end,
    CASE WHEN computed_end IS NULL THEN 'unknown' WHEN end_timestamp IS NULL THEN 'missing'
        WHEN end_timestamp < start_timestamp THEN 'before_start' WHEN end_timestamp = computed_end THEN 'ok'
        WHEN end_timestamp < computed_end THEN 'early' ELSE 'late' END AS end_status
FROM repaired
