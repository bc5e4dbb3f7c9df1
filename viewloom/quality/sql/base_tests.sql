SELECT base AS model, column_name, test_name, [] AS args FROM {{ feed_key_tests }}
UNION ALL
SELECT 'viewing_enriched', unnest(['session_id', 'user_id', 'content_id', 'watch_duration_seconds',
    'total_duration_minutes', 'view_duration_minutes', 'completion_rate', 'is_completed_view',
    'start_timestamp', 'end_timestamp', 'viewing_date', 'device_type', 'os']), 'not_null', []
UNION ALL VALUES
    ('base_contents', 'genre', 'accepted_values',
        ['Action', 'Aventure', 'Comédie', 'Éducatif', 'Science-Fiction', 'Fantaisie', 'Documentaire']),
    ('base_users', 'age', 'accepted_range', ['13', '70']),
    ('base_users', 'subscription_type', 'accepted_values', ['Gratuit']),
    ('base_viewing_logs', 'user_id', 'relationships', ['base_users', 'user_id']),
    ('base_viewing_logs', 'content_id', 'relationships', ['base_contents', 'content_id']),
    ('base_social_media', 'platform', 'accepted_values', ['Twitter', 'Facebook', 'TikTok', 'Instagram']),
    ('viewing_enriched', 'completion_rate', 'accepted_range', ['0', '1'])
