WITH sizes AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY ingestion_date DESC) AS recency
    FROM {{ delivery_sizes }}
)
SELECT name AS feed, newest.ingestion_date AS newest_date, previous.ingestion_date AS previous_date,
    coalesce(newest.row_count, 0) AS newest_rows, coalesce(previous.row_count, 0) AS previous_rows,
    DATE '2025-11-30' - newest_date AS age_days, coalesce(age_days <= 0, false) AS is_fresh
FROM unnest(['raw_contents', 'raw_users', 'raw_viewing_logs', 'raw_social_mentions']) AS feeds(name)
LEFT JOIN sizes AS newest ON newest.feed = name AND newest.recency = 1
LEFT JOIN sizes AS previous ON previous.feed = name AND previous.recency = 2
