WITH starts AS (
    SELECT * FROM {{ users_per_delivery }}
    WINDOW by_date AS (PARTITION BY user_id ORDER BY ingestion_date)
    QUALIFY row_number() OVER by_date = 1
        OR country IS DISTINCT FROM lag(country) OVER by_date
        OR age IS DISTINCT FROM lag(age) OVER by_date
        OR subscription_type IS DISTINCT FROM lag(subscription_type) OVER by_date
)
SELECT user_id, row_number() OVER by_start AS version_no, country, age, subscription_type,
    ingestion_date AS valid_from, lead(ingestion_date) OVER by_start AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW by_start AS (PARTITION BY user_id ORDER BY ingestion_date)
