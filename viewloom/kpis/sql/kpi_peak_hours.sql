WITH starts AS (
    SELECT user_id, unnest([dayname(viewing_date), 'All']) AS day_of_week,
        hour(make_timestamp(epoch_us(start_timestamp))) AS start_hour
    FROM {{ views }}
), grid AS (
    SELECT day_of_week, unnest(range(24)) AS start_hour
    FROM unnest(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday', 'All'])
        AS days(day_of_week)
)
SELECT day_of_week, start_hour, count(user_id) AS views, count(DISTINCT user_id) AS unique_viewers,
    rank() OVER (PARTITION BY day_of_week ORDER BY count(DISTINCT user_id) DESC) AS peak_rank
FROM grid
LEFT JOIN starts USING (day_of_week, start_hour)
GROUP BY 1, 2
