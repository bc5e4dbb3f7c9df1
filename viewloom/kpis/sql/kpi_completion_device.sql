SELECT content_id, device_type, count(*) AS views, avg(completion_rate) AS avg_completion_rate,
    count(*) FILTER (is_completed_view) / count(*) AS completed_share
FROM {{ views }}
GROUP BY ALL
