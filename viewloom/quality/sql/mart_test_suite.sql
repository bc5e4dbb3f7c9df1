WITH cells AS {{ mart_cells }},
declared(model, keys, filled) AS (VALUES
    ('dim_users', ['user_sk', 'user_id'], ['country', 'age', 'days_since_registration']),
    ('dim_content', ['content_sk', 'content_id'], ['title', 'season_number', 'episode_number',
        'release_date', 'release_year', 'duration_minutes', 'production_cost_euros']),
    ('dim_series', ['series_sk'], ['series_name', 'genre', 'target_age_group', 'first_release_year',
        'total_seasons', 'total_episodes']),
    ('dim_devices', ['device_sk'], ['device_type', 'os']),
    ('dim_date', ['date_sk', 'full_date'], ['year', 'quarter', 'month', 'week_number', 'day_of_week',
        'is_weekend']),
    ('fct_viewings', ['viewing_sk'], ['user_fk', 'content_fk', 'series_fk', 'date_fk', 'device_fk',
        'view_duration_minutes', 'completion_rate', 'is_completed_view', 'start_timestamp',
        'end_timestamp'])
), tests(model, column_name, test_name, args) AS (
    SELECT model, unnest(keys || filled), 'not_null', [] FROM declared
    UNION ALL SELECT model, unnest(keys), 'unique', [] FROM declared
    UNION ALL VALUES
        ('dim_series', 'genre', 'accepted_values',
            ['Action', 'Aventure', 'Comédie', 'Éducatif', 'Science-Fiction', 'Fantaisie', 'Documentaire']),
        ('dim_date', 'quarter', 'accepted_range', ['1', '4']),
        ('dim_date', 'month', 'accepted_range', ['1', '12']),
        ('fct_viewings', 'completion_rate', 'accepted_range', ['0', '1']),
        ('fct_viewings', 'user_fk', 'relationships', ['dim_users', 'user_sk']),
        ('fct_viewings', 'content_fk', 'relationships', ['dim_content', 'content_sk']),
        ('fct_viewings', 'series_fk', 'relationships', ['dim_series', 'series_sk']),
        ('fct_viewings', 'date_fk', 'relationships', ['dim_date', 'date_sk']),
        ('fct_viewings', 'device_fk', 'relationships', ['dim_devices', 'device_sk'])
)
SELECT * FROM {{ failure_counts }}
