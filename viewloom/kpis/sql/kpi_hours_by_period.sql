WITH dated AS {{ views_per_period }},
periods AS (
    SELECT grain,
        unnest(generate_series(min(period_start), max(period_start), ('1 ' || grain)::INTERVAL))::DATE
            AS period_start
    FROM dated
    GROUP BY grain
)
SELECT grain, period_start, count(session_id) AS views,
    coalesce(sum(watch_duration_seconds), 0) / 3600 AS hours
FROM periods
LEFT JOIN dated USING (grain, period_start)
GROUP BY ALL
