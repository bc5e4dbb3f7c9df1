WITH pairs AS (
    SELECT mention_id, content_id, publication_timestamp,
        (epoch_us(start_timestamp) - epoch_us(publication_timestamp)) / 3600000000 AS hours_later
    FROM {{ base_social_media }} AS mentions
    LEFT JOIN {{ views }} AS views USING (content_id)
    WHERE publication_timestamp IS NOT NULL AND content_id IN (SELECT content_id FROM {{ base_contents }})
)
SELECT mention_id, content_id, publication_timestamp,
    count(*) FILTER (hours_later >= -24 AND hours_later < 0) AS views_before,
    count(*) FILTER (hours_later >= 0 AND hours_later < 24) AS views_after,
    views_after / nullif(views_before, 0) AS lift
FROM pairs
GROUP BY 1, 2, 3
