WITH cells AS (
    SELECT genre, age_band, count(*) AS views, count(DISTINCT user_id) AS unique_viewers,
        coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
    FROM {{ views }}
    GROUP BY ALL
)
SELECT *, views / sum(views) OVER (PARTITION BY age_band) AS share_of_band,
    share_of_band / (sum(views) OVER (PARTITION BY genre) / sum(views) OVER ()) AS affinity
FROM cells
