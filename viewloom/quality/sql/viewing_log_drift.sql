WITH dates AS (
    SELECT ingestion_date, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous_date
    FROM (SELECT DISTINCT ingestion_date FROM raw_viewing_logs)
), states AS (
    SELECT session_id, ingestion_date, make_timestamp(epoch_us(start_timestamp))::DATE AS started_on,
        json_array(user_id, content_id, start_timestamp, end_timestamp, watch_duration_seconds,
            device_type, os)::VARCHAR AS state
    FROM {{ sessions_per_delivery }}
), compared AS (
    SELECT *, lag(state) OVER (PARTITION BY session_id ORDER BY ingestion_date) AS earlier FROM states
)
SELECT ingestion_date, count(*) AS sessions, count(*) FILTER (earlier IS NULL) AS new_sessions,
    count(*) FILTER (earlier IS NULL AND started_on < previous_date) AS late_sessions,
    count(*) FILTER (earlier != state) AS corrected_sessions
FROM compared
JOIN dates USING (ingestion_date)
GROUP BY ingestion_date
