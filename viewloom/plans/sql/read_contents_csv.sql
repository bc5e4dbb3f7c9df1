SELECT f[1] AS content_id, f[2] AS title, f[3] AS series_name,
    TRY_CAST(f[4] AS BIGINT) AS season_number, TRY_CAST(f[5] AS BIGINT) AS episode_number,
    f[6] AS genre, f[7] AS target_age_group, f[8] AS production_type,
    TRY_CAST(f[9] AS DATE) AS release_date, TRY_CAST(f[10] AS DOUBLE) AS duration_minutes,
    TRY_CAST(f[11] AS DOUBLE) AS production_cost_euros, ingestion_date
FROM {{ csv_lines }}
WHERE file_name = 'contents.csv' AND len(f) = 11
    AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d+') AND season_number IS NOT NULL)
    AND (f[5] IS NULL OR regexp_full_match(f[5], '[+-]?\d+') AND episode_number IS NOT NULL)
    AND (f[9] IS NULL OR f[9] = strftime(release_date, '%Y-%m-%d'))
    AND (f[10] IS NULL OR regexp_full_match(f[10], '[+-]?(\d+\.?\d*|\.\d+)'))
    AND (f[11] IS NULL OR regexp_full_match(f[11], '[+-]?(\d+\.?\d*|\.\d+)'))
