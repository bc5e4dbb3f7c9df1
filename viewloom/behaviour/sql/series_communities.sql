WITH RECURSIVE linked AS MATERIALIZED (
    SELECT series_name AS source, other_series AS target
    FROM {{ series_pairs }}
    WHERE 5 * shared_viewers >= all_viewers
), reachable(series_name, reached) AS (
    SELECT DISTINCT series_name, series_name FROM {{ views }} WHERE series_name IS NOT NULL
    UNION
    SELECT series_name, target FROM reachable JOIN linked ON source = reached
)
SELECT series_name, min(reached) AS community, count(*) AS community_size,
    (SELECT count(*) FROM linked WHERE source = series_name) AS links
FROM reachable
GROUP BY series_name
