-- Every mention row that has an id, trimmed, repeats included.
SELECT
    regexp_replace(
        COLUMNS(['mention_id', 'content_id', 'content_title_mentioned', 'platform', 'author_id', 'mention_text']),
        '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
    likes_count, shares_count, publication_timestamp, ingestion_date
FROM raw_social_mentions
WHERE mention_id IS NOT NULL
