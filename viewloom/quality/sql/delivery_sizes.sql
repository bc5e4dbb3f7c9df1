SELECT 'raw_contents' AS feed, ingestion_date, count(*) AS row_count FROM raw_contents GROUP BY 2
UNION ALL SELECT 'raw_users', ingestion_date, count(*) FROM raw_users GROUP BY 2
UNION ALL SELECT 'raw_viewing_logs', ingestion_date, count(*) FROM raw_viewing_logs GROUP BY 2
UNION ALL SELECT 'raw_social_mentions', ingestion_date, count(*) FROM raw_social_mentions GROUP BY 2
