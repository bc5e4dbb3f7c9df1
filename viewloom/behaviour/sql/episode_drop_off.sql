WITH views AS {{ views }},
episodes AS (
    SELECT content_id, series_name, row_number() OVER in_series AS episode_position,
        lead(content_id) OVER in_series AS next_content_id
    FROM {{ base_contents }}
    WHERE series_name IS NOT NULL AND season_number IS NOT NULL AND episode_number IS NOT NULL
    WINDOW in_series AS (PARTITION BY series_name ORDER BY season_number, episode_number, content_id)
)
SELECT episodes.*, count(DISTINCT own.user_id) AS viewers,
    if(next_content_id IS NULL, NULL, count(DISTINCT later.user_id)) AS continued_viewers,
    continued_viewers / nullif(viewers, 0) AS continuation_rate
FROM episodes
LEFT JOIN views AS own ON own.content_id = episodes.content_id
LEFT JOIN views AS later ON later.content_id = next_content_id AND later.user_id = own.user_id
    AND later.start_timestamp > own.start_timestamp
GROUP BY 1, 2, 3, 4
