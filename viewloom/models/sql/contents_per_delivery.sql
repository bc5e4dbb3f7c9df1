-- Each delivery of the catalogue, cleaned by itself.
WITH trimmed AS (
    SELECT
        regexp_replace(
            COLUMNS(['content_id', 'title', 'series_name', 'genre', 'target_age_group', 'production_type']),
            '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'),
        season_number, episode_number, release_date,
        TRY_CAST(round(duration_minutes) AS BIGINT) AS duration_minutes,
        TRY_CAST(round(production_cost_euros) AS BIGINT) AS production_cost_euros,
        ingestion_date
    FROM raw_contents
    WHERE content_id IS NOT NULL
)
SELECT content_id, title, series_name, season_number, episode_number, genre, target_age_group,
    production_type, release_date, duration_minutes, production_cost_euros, ingestion_date
FROM trimmed
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, content_id
    ORDER BY release_date DESC NULLS LAST, title, series_name, season_number, episode_number, genre,
        target_age_group, production_type, duration_minutes, production_cost_euros) = 1
