WITH weeks AS (
    SELECT DISTINCT user_id, week_start, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{ views }}
), cells AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size,
        unnest(generate_series(0, ((SELECT max(week_start) FROM weeks) - cohort_week) // 7)) AS weeks_later
    FROM weeks
    GROUP BY cohort_week
)
SELECT cells.cohort_week, weeks_later, count(user_id) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM cells
LEFT JOIN weeks ON weeks.cohort_week = cells.cohort_week AND week_start - cells.cohort_week = 7 * weeks_later
GROUP BY 1, 2, 4
