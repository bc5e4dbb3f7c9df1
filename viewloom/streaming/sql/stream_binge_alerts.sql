WITH firsts AS (
    SELECT user_id, series_name, event_date AS viewing_date, content_id, min(start_timestamp) AS first_start
    FROM {{ timely_log_rows }} AS logs
    JOIN {{ base_contents }} AS contents USING (content_id)
    WHERE user_id IS NOT NULL AND series_name IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, series_name, viewing_date, count(*) AS episodes,
    list(first_start ORDER BY first_start)[3] AS reached_at
FROM firsts
GROUP BY 1, 2, 3
HAVING count(*) >= 3
