SELECT 'viewing_enriched' AS table_name, count(*) AS row_count FROM {{ viewing_enriched }}
UNION ALL SELECT 'dim_users', count(*) FROM {{ dim_users }}
UNION ALL SELECT 'dim_content', count(*) FROM {{ dim_content }}
UNION ALL SELECT 'dim_series', count(*) FROM {{ dim_series }}
UNION ALL SELECT 'dim_devices', count(*) FROM {{ dim_devices }}
UNION ALL SELECT 'dim_date', count(*) FROM {{ dim_date }}
UNION ALL SELECT 'fct_viewings', count(*) FROM {{ fct_viewings }}
