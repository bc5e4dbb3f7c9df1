-- A row per occurrence of a term in a clean mention.
WITH terms AS (
    SELECT mention_id, unnest(regexp_extract_all(lower(nfc_normalize(clean_text)), '\pL+')) AS term
    FROM {{ strip_mention_html }}
)
SELECT mention_id, content_id, platform, term
FROM terms
JOIN {{ base_social_media }} USING (mention_id)
WHERE length(term) >= 3 AND term NOT IN (SELECT stop_word FROM stop_words)
