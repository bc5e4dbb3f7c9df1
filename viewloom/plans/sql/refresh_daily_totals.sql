SELECT make_timestamp(epoch_us(start_timestamp))::DATE AS viewing_date, content_id,
    count(*) AS sessions, coalesce(sum(watch_duration_seconds), 0)::BIGINT AS watch_seconds
FROM {{ latest_sessions }}
WHERE start_timestamp IS NOT NULL AND content_id IS NOT NULL
GROUP BY ALL
