WITH cells AS {{ staging_cells }},
tests(model, column_name, test_name, args) AS (
    SELECT staging, column_name, test_name, [] FROM {{ feed_key_tests }}
    UNION ALL VALUES
        ('stg_contents', 'genre', 'accepted_values',
            ['Action', 'Aventure', 'Comédie', 'Éducatif', 'Science-Fiction', 'Fantaisie', 'Documentaire']),
        ('stg_contents', 'target_age_group', 'accepted_values', ['3-5 ans', '6-8 ans', '9-12 ans',
            '13-17 ans', '18-24 ans', '25-34 ans', '35-44 ans', '45-54 ans']),
        ('stg_contents', 'production_type', 'accepted_values', ['Original', 'Achat']),
        ('stg_users', 'age', 'accepted_range', ['13', '70']),
        ('stg_users', 'country', 'accepted_values', ['FR', 'BE', 'CH', 'LU']),
        ('stg_users', 'subscription_type', 'accepted_values', ['Gratuit']),
        ('stg_viewing_logs', 'watch_duration_seconds', 'positive_values', []),
        ('stg_viewing_logs', 'user_id', 'relationships', ['stg_users', 'user_id']),
        ('stg_viewing_logs', 'content_id', 'relationships', ['stg_contents', 'content_id']),
        ('stg_social_mentions', 'platform', 'accepted_values',
            ['Twitter', 'Facebook', 'TikTok', 'Instagram'])
)
SELECT * FROM {{ failure_counts }}
