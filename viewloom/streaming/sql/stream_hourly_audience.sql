SELECT make_timestamptz(epoch_us(start_timestamp) // 3600000000 * 3600000000) AS hour_start, device_type,
    count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS viewers
FROM {{ timely_log_rows }}
WHERE user_id IS NOT NULL
GROUP BY ALL
