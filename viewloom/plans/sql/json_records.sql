-- Each line that is one JSON object and has no unreadable timestamp, with its timestamps.
WITH objects AS (
    SELECT file_name, ingestion_date, TRY_CAST(line_text AS JSON) AS j,
        if(file_name = 'viewing_logs.json',
            [j ->> 'start_timestamp', j ->> 'end_timestamp'], [j ->> 'publication_timestamp']) AS texts
    FROM feed_lines
    WHERE file_name IN ('viewing_logs.json', 'social_media_mentions.json')
)
SELECT file_name, ingestion_date, j, [
        CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+') THEN TRY_CAST(text || 'Z' AS TIMESTAMPTZ)
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)') THEN TRY_CAST(text AS TIMESTAMPTZ)
        END FOR text IN texts
    ] AS times
FROM objects
WHERE json_type(j) = 'OBJECT' AND list_count(times) = list_count(texts)
