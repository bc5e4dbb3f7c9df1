WITH days AS (
    SELECT DISTINCT user_id, viewing_date, min(viewing_date) OVER (PARTITION BY user_id) AS first_day
    FROM {{ views }}
), cohorts AS (
    SELECT first_day AS viewing_date, count(DISTINCT user_id) AS newcomers,
        count(*) FILTER (days.viewing_date = first_day + 1) AS back_1,
        count(*) FILTER (days.viewing_date = first_day + 7) AS back_7,
        count(*) FILTER (days.viewing_date = first_day + 30) AS back_30
    FROM days
    GROUP BY first_day
), daily AS (
    SELECT viewing_date, count(*) AS active_users, max(viewing_date) OVER () - viewing_date AS days_left
    FROM days
    GROUP BY viewing_date
)
SELECT viewing_date, active_users, coalesce(newcomers, 0) AS new_users,
    if(days_left >= 1, back_1 / newcomers, NULL) AS retention_d1,
    if(days_left >= 7, back_7 / newcomers, NULL) AS retention_d7,
    if(days_left >= 30, back_30 / newcomers, NULL) AS retention_d30
FROM daily
LEFT JOIN cohorts USING (viewing_date)
