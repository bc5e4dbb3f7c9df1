WITH days AS (
    SELECT series_name, user_id, viewing_date, count(DISTINCT content_id) AS episodes
    FROM {{ viewing_enriched }}
    GROUP BY ALL
), audience AS (
    SELECT series_name, count(DISTINCT user_id) FILTER (episodes >= 3) AS bingers,
        count(DISTINCT user_id) AS viewers
    FROM days
    GROUP BY ALL
), listings AS (
    SELECT series_name, genre, target_age_group, min(year(release_date)) AS first_release_year,
        count(DISTINCT season_number) AS total_seasons, count(DISTINCT episode_number) AS total_episodes
    FROM {{ base_contents }}
    GROUP BY ALL
)
SELECT md5(coalesce(series_name, '_dbt_utils_surrogate_key_null_')) AS series_sk, listings.*,
    coalesce(bingers, 0) AS binge_watchers_count, coalesce(viewers, 0) AS total_viewers
FROM listings
LEFT JOIN audience USING (series_name)
