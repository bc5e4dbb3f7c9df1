SELECT count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
    coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours, avg(completion_rate) AS avg_completion_rate,
    count(*) FILTER (is_completed_view) AS completed_views, count(DISTINCT content_id) AS contents_viewed
FROM {{ views }}
