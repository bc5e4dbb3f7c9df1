-- For each feed: every column is filled, and the first is unique.
WITH feeds(staging, base, names) AS (VALUES
    ('stg_contents', 'base_contents', ['content_id', 'title', 'series_name', 'season_number',
        'episode_number', 'genre', 'target_age_group', 'production_type', 'release_date',
        'duration_minutes', 'production_cost_euros']),
    ('stg_users', 'base_users', ['user_id', 'registration_date', 'country', 'age', 'subscription_type']),
    ('stg_viewing_logs', 'base_viewing_logs', ['session_id', 'user_id', 'content_id', 'start_timestamp',
        'end_timestamp', 'watch_duration_seconds', 'device_type', 'os']),
    ('stg_social_mentions', 'base_social_media', ['mention_id', 'content_id', 'content_title_mentioned',
        'platform', 'author_id', 'mention_text', 'likes_count', 'shares_count', 'publication_timestamp'])
)
SELECT staging, base, unnest(names) AS column_name, 'not_null' AS test_name FROM feeds
UNION ALL SELECT staging, base, names[1], 'unique' FROM feeds
