WITH marked AS (
    SELECT *, epoch_us(start_timestamp)
        - lag(epoch_us(start_timestamp)) OVER (PARTITION BY user_id ORDER BY start_timestamp) AS gap
    FROM {{ timely_log_rows }}
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, sum(if(gap < 3600000000, 0, 1)) OVER (PARTITION BY user_id ORDER BY start_timestamp) AS visit
    FROM marked
)
SELECT user_id, min(start_timestamp) AS first_start, max(start_timestamp) AS last_start,
    count(DISTINCT session_id) AS sessions, count(DISTINCT content_id) AS episodes
FROM numbered
GROUP BY user_id, visit
