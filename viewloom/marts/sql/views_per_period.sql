-- Each view three times: in its day, its week and its month.
SELECT *, unnest(['day', 'week', 'month']) AS grain,
    unnest([viewing_date, week_start, date_trunc('month', viewing_date)::DATE]) AS period_start
FROM {{ views }}
