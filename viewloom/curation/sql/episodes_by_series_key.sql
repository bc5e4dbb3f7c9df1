WITH split AS (
    SELECT content_id, string_split(content_id, '_') AS pieces,
        list_position([regexp_matches(piece, '^s[0-9][0-9]') FOR piece IN pieces], true) AS season_at
    FROM {{ base_contents }}
)
SELECT CASE WHEN season_at IS NULL THEN content_id WHEN season_at = 1 THEN ''
        ELSE array_to_string(pieces[:season_at - 1], '_') END AS series_key,
    count(*) AS episode_count, list(content_id ORDER BY content_id) AS content_ids
FROM split
GROUP BY 1
