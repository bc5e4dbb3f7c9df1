WITH mappings AS (SELECT DISTINCT * FROM label_mappings)
SELECT session_id, coalesce(d.standard_label, device_type) AS device_type,
    coalesce(o.standard_label, os) AS os, coalesce(c.standard_label, user_country) AS country,
    list_count([enriched.device_type, enriched.os, user_country])
        - list_count([d.raw_label, o.raw_label, c.raw_label]) AS unmapped_labels
FROM {{ viewing_enriched }} AS enriched
LEFT JOIN mappings AS d ON d.label_kind = 'device_type' AND d.raw_label = lower(device_type)
LEFT JOIN mappings AS o ON o.label_kind = 'os' AND o.raw_label = lower(os)
LEFT JOIN mappings AS c ON c.label_kind = 'country' AND c.raw_label = lower(user_country)
