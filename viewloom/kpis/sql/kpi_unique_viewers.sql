WITH labelled AS (
    SELECT user_id, unnest(['content', 'series', 'genre']) AS dimension,
        unnest([content_id, series_name, genre]) AS dimension_value
    FROM {{ views }}
)
SELECT dimension, dimension_value, count(DISTINCT user_id) AS unique_viewers, count(*) AS views,
    unique_viewers / (SELECT count(DISTINCT user_id) FROM labelled) AS reach
FROM labelled
GROUP BY 1, 2
