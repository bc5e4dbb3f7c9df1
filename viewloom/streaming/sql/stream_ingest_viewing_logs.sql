-- Streaming the files gives the same rows as reading them at once.
SELECT * FROM {{ read_viewing_logs_json }}
