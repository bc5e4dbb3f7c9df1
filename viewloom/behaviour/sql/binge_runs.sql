WITH marked AS (
    SELECT *, start_timestamp + to_seconds(watch_duration_seconds) AS ends_at,
        series_name = lag(series_name) OVER by_start
            AND start_timestamp <= lag(ends_at) OVER by_start + INTERVAL 20 MINUTE AS continues
    FROM {{ views }}
    WINDOW by_start AS (PARTITION BY user_id ORDER BY start_timestamp, session_id)
), numbered AS (
    SELECT *,
        sum(if(continues, 0, 1)) OVER (PARTITION BY user_id ORDER BY start_timestamp, session_id) AS run
    FROM marked
)
SELECT first(session_id ORDER BY start_timestamp, session_id) AS first_session_id, user_id, series_name,
    min(start_timestamp) AS run_start, max(ends_at) AS run_end, count(*) AS views,
    count(DISTINCT content_id) AS episodes, sum(watch_duration_seconds)::BIGINT AS watch_seconds
FROM numbered
GROUP BY user_id, series_name, run
HAVING episodes >= 3
