SELECT * FROM {{ users_per_delivery }}
WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_users)
