WITH earlier AS (
    WITH raw_contents AS (SELECT * FROM raw_contents WHERE ingestion_date <= DATE '2025-09-14'),
    raw_users AS (SELECT * FROM raw_users WHERE ingestion_date <= DATE '2025-09-14'),
    raw_viewing_logs AS (SELECT * FROM raw_viewing_logs WHERE ingestion_date <= DATE '2025-09-14')
    SELECT * FROM {{ table_sizes }}
), latest AS (
    SELECT *, table_name NOT IN ('viewing_enriched', 'dim_users') AS built_on_restart
    FROM {{ table_sizes }}
)
SELECT table_name, if(built_on_restart, earlier.row_count, latest.row_count) AS rows_at_stop,
    built_on_restart, latest.row_count AS final_rows
FROM earlier
JOIN latest USING (table_name)
