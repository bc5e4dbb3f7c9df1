WITH marked AS (
    SELECT content_id, session_id, user_id, watch_duration_seconds, completion_rate, is_completed_view,
        series_name IS NOT NULL AND count(DISTINCT content_id)
            OVER (PARTITION BY production_type, user_id, series_name, viewing_date) >= 3 AS binged,
        count(DISTINCT viewing_date) OVER (PARTITION BY production_type, user_id) >= 2 AS returned
    FROM {{ views }}
)
SELECT production_type, count(DISTINCT content_id) AS episodes, count(session_id) AS views,
    count(DISTINCT user_id) AS unique_viewers, coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours,
    avg(completion_rate) AS avg_completion_rate, avg(is_completed_view::INT) AS completed_share,
    count(DISTINCT user_id) FILTER (binged) AS binge_watchers,
    count(DISTINCT user_id) FILTER (returned) / nullif(unique_viewers, 0) AS return_rate
FROM {{ base_contents }} AS contents
LEFT JOIN marked USING (content_id)
GROUP BY production_type
