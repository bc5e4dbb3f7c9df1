-- The episodes with a non-empty normalised title.
SELECT content_id AS episode_id,
    trim(regexp_replace(lower(nfc_normalize(title)), '[^\pL\p{Nd}]+', ' ', 'g')) AS known_title
FROM {{ base_contents }}
WHERE known_title != ''
