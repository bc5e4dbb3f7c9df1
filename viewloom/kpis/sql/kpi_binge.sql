WITH days AS (
    SELECT series_name, user_id, viewing_date, count(DISTINCT content_id) AS episodes
    FROM {{ views }}
    WHERE series_name IS NOT NULL
    GROUP BY ALL
), same_day AS (
    SELECT series_name, count(DISTINCT user_id) AS viewers,
        count(DISTINCT user_id) FILTER (episodes >= 3) AS same_day_bingers
    FROM days
    GROUP BY ALL
)
SELECT series_name, viewers, same_day_bingers, count(user_id) AS runs,
    count(DISTINCT user_id) AS run_bingers, coalesce(max(episodes), 0) AS longest_run,
    same_day_bingers / viewers AS binge_share
FROM same_day
LEFT JOIN {{ binge_runs }} USING (series_name)
GROUP BY 1, 2, 3
