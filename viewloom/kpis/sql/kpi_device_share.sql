WITH devices AS (
    SELECT device_type, count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
        coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
    FROM {{ views }}
    GROUP BY ALL
)
SELECT *, views / sum(views) OVER () AS view_share, hours / nullif(sum(hours) OVER (), 0) AS hours_share
FROM devices
