WITH labelled AS (
    SELECT *, unnest(['series', 'genre']) AS dimension, unnest([series_name, genre]) AS dimension_value
    FROM {{ views }}
)
SELECT dimension, dimension_value, count(*) AS views, avg(completion_rate) AS avg_completion_rate,
    count(*) FILTER (is_completed_view) / count(*) AS completed_share
FROM labelled
GROUP BY ALL
