WITH episodes AS (
    SELECT content_id, if(contents.series_name != '', contents.series_name, title) AS series_name,
        coalesce(standard_label, contents.genre) AS genre, raw_label IS NOT NULL AS genre_mapped,
        contents.series_name IS NULL OR contents.series_name = '' AS series_filled
    FROM {{ base_contents }} AS contents
    LEFT JOIN (SELECT DISTINCT * FROM label_mappings) ON label_kind = 'genre' AND raw_label = lower(genre)
)
SELECT *,
    if(series_name IS NULL, NULL, count(DISTINCT genre) OVER (PARTITION BY series_name)) AS series_genres
FROM episodes
