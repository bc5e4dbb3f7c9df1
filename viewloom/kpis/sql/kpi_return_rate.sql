WITH days AS (
    SELECT user_id, viewing_date - lag(viewing_date) OVER (PARTITION BY user_id ORDER BY viewing_date) AS gap
    FROM (SELECT DISTINCT user_id, viewing_date FROM {{ views }})
)
SELECT count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS returning_users,
    returning_users / nullif(active_users, 0) AS return_rate,
    count(gap) AS gaps, avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM days
