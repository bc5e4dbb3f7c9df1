WITH typed AS (
    SELECT mention_id, content_id,
        trim(regexp_replace(lower(nfc_normalize(content_title_mentioned)), '[^\pL\p{Nd}]+', ' ', 'g'))
            AS normalised_title
    FROM {{ base_social_media }}
)
SELECT mention_id, normalised_title, count(episode_id) AS candidates,
    if(candidates = 1, min(episode_id), NULL) AS matched_content_id,
    matched_content_id = content_id AS agrees_with_id
FROM typed
LEFT JOIN {{ episode_titles }} ON known_title = normalised_title
GROUP BY mention_id, normalised_title, content_id
