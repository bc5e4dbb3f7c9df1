SELECT j ->> 'mention_id' AS mention_id, j ->> 'content_id' AS content_id,
    j ->> 'content_title_mentioned' AS content_title_mentioned, j ->> 'platform' AS platform,
    j ->> 'author_id' AS author_id, j ->> 'mention_text' AS mention_text,
    TRY_CAST(j ->> 'likes_count' AS BIGINT) AS likes_count,
    TRY_CAST(j ->> 'shares_count' AS BIGINT) AS shares_count,
    times[1] AS publication_timestamp, ingestion_date
FROM {{ json_records }}
WHERE file_name = 'social_media_mentions.json'
    AND coalesce(json_type(j, 'likes_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
    AND coalesce(json_type(j, 'shares_count'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT')
