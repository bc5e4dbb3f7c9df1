WITH dates AS (
    SELECT ingestion_date, lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_date
    FROM (SELECT DISTINCT ingestion_date FROM raw_contents)
), snapshots AS (
    SELECT * FROM {{ contents_per_delivery }} JOIN dates USING (ingestion_date)
), compared AS (
    SELECT coalesce(b.ingestion_date, a.next_date) AS ingestion_date,
        coalesce(b.content_id, a.content_id) AS content_id,
        CASE WHEN a.content_id IS NULL THEN 'added' WHEN b.content_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',',
            if(a.duration_minutes IS DISTINCT FROM b.duration_minutes, 'duration_minutes', NULL),
            if(a.episode_number IS DISTINCT FROM b.episode_number, 'episode_number', NULL),
            if(a.genre IS DISTINCT FROM b.genre, 'genre', NULL),
            if(a.production_cost_euros IS DISTINCT FROM b.production_cost_euros, 'production_cost_euros', NULL),
            if(a.production_type IS DISTINCT FROM b.production_type, 'production_type', NULL),
            if(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
            if(a.season_number IS DISTINCT FROM b.season_number, 'season_number', NULL),
            if(a.series_name IS DISTINCT FROM b.series_name, 'series_name', NULL),
            if(a.target_age_group IS DISTINCT FROM b.target_age_group, 'target_age_group', NULL),
            if(a.title IS DISTINCT FROM b.title, 'title', NULL)) END AS changed_columns
    FROM snapshots AS a
    FULL JOIN snapshots AS b ON a.content_id = b.content_id AND a.next_date = b.ingestion_date
)
SELECT * FROM compared WHERE ingestion_date IS NOT NULL AND changed_columns IS DISTINCT FROM ''
