WITH episodes AS (
    SELECT content_id, title, count(DISTINCT user_id) AS unique_viewers,
        coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
    FROM {{ views }}
    GROUP BY ALL
)
SELECT 'viewers' AS ranked_by, row_number() OVER (ORDER BY unique_viewers DESC, content_id) AS top_rank, *
FROM episodes QUALIFY top_rank <= 10
UNION ALL
SELECT 'hours', row_number() OVER (ORDER BY hours DESC, content_id) AS top_rank, *
FROM episodes QUALIFY top_rank <= 10
