SELECT episode_scope, count(content_id) AS episodes,
    nullif(corr(mentions, views), 'NaN'::DOUBLE) AS mentions_views_corr,
    nullif(corr(likes, views), 'NaN'::DOUBLE) AS likes_views_corr
FROM unnest(['all', 'Original', 'Achat']) AS scopes(episode_scope)
LEFT JOIN {{ episode_buzz }} ON episode_scope = 'all' OR episode_scope = production_type
GROUP BY episode_scope
