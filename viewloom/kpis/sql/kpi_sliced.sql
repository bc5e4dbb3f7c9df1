SELECT viewing_date, count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
    coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours, avg(completion_rate) AS avg_completion_rate
FROM {{ views }}
WHERE viewing_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
    AND device_type IN ('smartphone', 'tablette') AND production_type = 'Original'
GROUP BY ROLLUP (viewing_date)
HAVING count(*) > 0
