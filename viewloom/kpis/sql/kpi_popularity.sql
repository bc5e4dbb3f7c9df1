SELECT content_id, views, mentions, likes,
    coalesce((views - min(views) OVER ()) / nullif(max(views) OVER () - min(views) OVER (), 0), 0)
        AS views_scaled,
    coalesce((likes - min(likes) OVER ()) / nullif(max(likes) OVER () - min(likes) OVER (), 0), 0)
        AS likes_scaled,
    (views_scaled + likes_scaled) / 2 AS popularity
FROM {{ episode_buzz }}
