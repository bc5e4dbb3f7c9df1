WITH weekly AS (
    SELECT genre, week_start, count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
        coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
    FROM {{ views }}
    GROUP BY ALL
)
SELECT weekly.*, weekly.hours / nullif(earlier.hours, 0) AS hours_ratio
FROM weekly
LEFT JOIN weekly AS earlier
    ON earlier.genre IS NOT DISTINCT FROM weekly.genre AND earlier.week_start = weekly.week_start - 7
