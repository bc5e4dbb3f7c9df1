SELECT content_id, platform, count(*) AS mentions, count(DISTINCT author_id) AS authors,
    TRY_CAST(sum(coalesce(likes_count, 0)) AS BIGINT) AS likes,
    TRY_CAST(sum(coalesce(shares_count, 0)) AS BIGINT) AS shares,
    TRY_CAST(sum(coalesce(likes_count, 0)) + sum(coalesce(shares_count, 0)) AS BIGINT) AS total_engagement
FROM {{ base_social_media }}
GROUP BY ALL
