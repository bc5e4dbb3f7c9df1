WITH asked AS (
    SELECT DISTINCT regexp_replace(user_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id
    FROM erasure_requests
    WHERE id != '' AND coalesce(requested_on <= '2025-12-04', true)
), ids(table_name, user_id) AS (
    SELECT 'raw_users', user_id FROM raw_users
    UNION ALL SELECT 'raw_viewing_logs', user_id FROM raw_viewing_logs
    UNION ALL SELECT 'viewing_enriched', user_id FROM {{ viewing_enriched }}
    UNION ALL SELECT 'dim_users', user_id FROM {{ dim_users }}
    UNION ALL SELECT 'mart_users', user_id FROM {{ mart_users }}
    UNION ALL SELECT 'user_history', user_id FROM {{ user_history }}
), matched(table_name, row_id, id) AS (
    SELECT table_name, row_number() OVER (), id
    FROM ids LEFT JOIN asked ON id = regexp_replace(user_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    UNION ALL
    SELECT 'fct_viewings', row_number() OVER (), id FROM {{ fct_viewings }} LEFT JOIN asked ON md5(id) = user_fk
    UNION ALL
    SELECT 'pseudonymised_viewings', row_number() OVER (), id
    FROM {{ pseudonymised_viewings }} LEFT JOIN asked ON sha256('demo-salt' || id) = user_pseudonym
    UNION ALL
    SELECT 'feed_lines', line_id, id
    FROM feed_lines
    LEFT JOIN (FROM asked WHERE regexp_full_match(id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'))
        ON contains(line_text, id)
)
SELECT table_name, count(DISTINCT row_id) AS rows_before,
    count(DISTINCT row_id) FILTER (id IS NOT NULL) AS rows_removed, rows_before - rows_removed AS rows_after,
    count(DISTINCT id) AS users_removed
FROM unnest(['raw_users', 'raw_viewing_logs', 'feed_lines', 'viewing_enriched', 'dim_users', 'fct_viewings',
    'mart_users', 'user_history', 'pseudonymised_viewings']) AS names(table_name)
LEFT JOIN matched USING (table_name)
GROUP BY table_name
