SELECT mention_id, content_id, platform,
    CASE WHEN regexp_matches(lower(mention_text), 'ador|super|incroyable|magnifique|excellent|bravo') THEN 1
        WHEN regexp_matches(lower(mention_text), 'déçu|nul|mauvais|décevant') THEN -1
        ELSE 0 END::DOUBLE AS sentiment_score,
    (sentiment_score + 1)::BIGINT AS sentiment_class
FROM {{ base_social_media }}
