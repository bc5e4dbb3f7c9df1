SELECT f[1] AS user_id, TRY_CAST(f[2] AS DATE) AS registration_date, f[3] AS country,
    TRY_CAST(f[4] AS DOUBLE) AS age, f[5] AS subscription_type, ingestion_date
FROM {{ csv_lines }}
WHERE file_name = 'users.csv' AND len(f) = 5
    AND (f[2] IS NULL OR f[2] = strftime(registration_date, '%Y-%m-%d'))
    AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)'))
