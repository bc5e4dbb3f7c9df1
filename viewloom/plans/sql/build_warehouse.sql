WITH sizes(model, layer, stored_as, row_count) AS (
    SELECT 'stg_contents', 'staging', 'view', count(*) FROM raw_contents
    UNION ALL SELECT 'stg_users', 'staging', 'view', count(*) FROM raw_users
    UNION ALL SELECT 'stg_viewing_logs', 'staging', 'view', count(*) FROM raw_viewing_logs
    UNION ALL SELECT 'stg_social_mentions', 'staging', 'view', count(*) FROM raw_social_mentions
    UNION ALL SELECT 'base_contents', 'base', 'view', count(*) FROM {{ base_contents }}
    UNION ALL SELECT 'base_users', 'base', 'view', count(*) FROM {{ base_users }}
    UNION ALL SELECT 'base_viewing_logs', 'base', 'view', count(*) FROM {{ base_viewing_logs }}
    UNION ALL SELECT 'base_social_media', 'base', 'view', count(*) FROM {{ base_social_media }}
    UNION ALL
    SELECT table_name, if(table_name = 'viewing_enriched', 'intermediate', 'marts'), 'table', row_count
    FROM {{ table_sizes }}
), results AS (
    SELECT * FROM {{ staging_test_suite }}
    UNION ALL SELECT * FROM {{ base_test_suite }}
    UNION ALL SELECT * FROM {{ mart_test_suite }}
)
SELECT sizes.*, count(*) AS test_count, count(*) FILTER (NOT passed) AS failed_tests
FROM sizes
JOIN results USING (model)
GROUP BY ALL
