SELECT year(viewing_date) AS year, month(viewing_date) AS month, genre,
    production_type, device_type, user_country AS country,
    count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
    coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours, avg(completion_rate) AS avg_completion_rate
FROM {{ views }}
GROUP BY 1, 2, 3, 4, 5, 6
