WITH sized AS (
    SELECT *, count(DISTINCT user_id) OVER (PARTITION BY genre, user_country, age_band) < 10 AS is_pooled
    FROM {{ views }}
)
SELECT genre, if(is_pooled, NULL, user_country) AS country, if(is_pooled, NULL, age_band) AS age_band,
    is_pooled, count(DISTINCT user_id) AS unique_viewers, count(*) AS views,
    coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
FROM sized
GROUP BY 1, 2, 3, 4
HAVING unique_viewers >= 10
