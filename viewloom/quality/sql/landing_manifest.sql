SELECT ingestion_date, file_name, count(DISTINCT file_name) AS feed_count,
    count(DISTINCT file_id) AS file_count, count(*) AS line_count,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    ((size_bytes * 100 + 524288) // 1048576) / 100 AS size_mb
FROM feed_lines
WHERE file_name IN ('contents.csv', 'users.csv', 'viewing_logs.json', 'social_media_mentions.json')
GROUP BY ingestion_date, ROLLUP (file_name)
