SELECT content_id, production_type, coalesce(watched, 0) AS views, coalesce(posts, 0) AS mentions,
    coalesce(liked, 0)::BIGINT AS likes
FROM {{ base_contents }} AS contents
LEFT JOIN (SELECT content_id, count(*) AS watched FROM {{ views }} GROUP BY ALL) USING (content_id)
LEFT JOIN (
    SELECT content_id, count(*) AS posts, sum(likes_count) AS liked
    FROM {{ base_social_media }}
    GROUP BY ALL
) USING (content_id)
