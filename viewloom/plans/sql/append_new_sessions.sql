SELECT * FROM {{ sessions_per_delivery }}
QUALIFY ingestion_date = min(ingestion_date) OVER (PARTITION BY session_id)
