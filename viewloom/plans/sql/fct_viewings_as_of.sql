WITH raw_contents AS (SELECT * FROM raw_contents WHERE ingestion_date <= DATE '2025-10-25'),
raw_users AS (SELECT * FROM raw_users WHERE ingestion_date <= DATE '2025-10-25'),
raw_viewing_logs AS (SELECT * FROM raw_viewing_logs WHERE ingestion_date <= DATE '2025-10-25')
SELECT * FROM {{ fct_viewings }}
