SELECT * FROM {{ clean_mention_rows }}
WHERE ingestion_date = (SELECT max(ingestion_date) FROM raw_social_mentions)
    AND mention_text IS NOT NULL AND content_title_mentioned IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY mention_id
    ORDER BY publication_timestamp DESC NULLS LAST, content_id, content_title_mentioned, platform,
        author_id, mention_text, likes_count, shares_count) = 1
