WITH accepted AS (
    SELECT 'contents.csv' AS file_name, ingestion_date, content_id AS id FROM {{ read_contents_csv }}
    UNION ALL SELECT 'users.csv', ingestion_date, user_id FROM {{ read_users_csv }}
    UNION ALL SELECT 'viewing_logs.json', ingestion_date, session_id FROM {{ read_viewing_logs_json }}
    UNION ALL SELECT 'social_media_mentions.json', ingestion_date, mention_id FROM {{ read_mentions_json }}
), counted AS (
    SELECT file_name, ingestion_date, count(*) AS records, count(DISTINCT id) AS ids
    FROM accepted
    GROUP BY ALL
), offered AS (
    SELECT file_name, ingestion_date, count(*) AS lines
    FROM feed_lines
    WHERE trim(line_text, ' ') != ''
        AND (file_name IN ('contents.csv', 'users.csv') AND line_no != 1
            OR file_name IN ('viewing_logs.json', 'social_media_mentions.json'))
    GROUP BY ALL
)
SELECT file_name, ingestion_date, coalesce(records, 0) AS accepted_rows,
    lines - accepted_rows AS rejected_lines, coalesce(ids, 0) AS distinct_ids
FROM offered
LEFT JOIN counted USING (file_name, ingestion_date)
