-- Each session ever delivered, from the last delivery that holds it.
SELECT * FROM {{ sessions_per_delivery }}
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY session_id)
