WITH stripped AS (
    SELECT mention_id, regexp_replace(mention_text, '<[A-Za-z/!][^>]*>', ' ', 'g') AS text,
        replace(replace(replace(replace(replace(replace(text,
            '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&amp;', '&') AS decoded,
        len(regexp_extract_all(mention_text, '<[A-Za-z/!][^>]*>')) AS tags_removed
    FROM {{ base_social_media }}
)
SELECT mention_id, trim(regexp_replace(decoded, '[\s\v\x85\pZ]+', ' ', 'g'), ' ') AS clean_text, tags_removed
FROM stripped
