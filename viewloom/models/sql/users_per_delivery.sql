-- Each delivery of the users, cleaned by itself.
WITH trimmed AS (
    SELECT
        regexp_replace(
            COLUMNS(['user_id', 'country', 'subscription_type']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        registration_date, age, ingestion_date
    FROM raw_users
    WHERE user_id IS NOT NULL AND registration_date IS NOT NULL AND age IS NOT NULL
), cleaned AS (
    SELECT user_id, registration_date, upper(country) AS country,
        TRY_CAST(round(age) AS BIGINT) AS age, subscription_type, ingestion_date
    FROM trimmed
)
SELECT * FROM cleaned
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, user_id
    ORDER BY registration_date, country, age, subscription_type) = 1
