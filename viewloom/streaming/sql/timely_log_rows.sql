-- The usable log rows of all deliveries that started at most 90 days before their delivery.
SELECT *, make_timestamp(epoch_us(start_timestamp))::DATE AS event_date
FROM {{ clean_log_rows }}
WHERE ingestion_date - event_date BETWEEN 0 AND 90
