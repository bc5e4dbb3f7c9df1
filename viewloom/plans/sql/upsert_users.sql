SELECT * EXCLUDE (ingestion_date), min(ingestion_date) OVER (PARTITION BY user_id) AS first_seen,
    ingestion_date AS last_seen,
    ingestion_date = (SELECT max(ingestion_date) FROM raw_users) AS in_newest
FROM {{ users_per_delivery }}
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY user_id)
