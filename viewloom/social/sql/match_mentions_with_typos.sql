-- Brute force: every unmatched title against every episode, trying each position for the edit.
WITH unmatched AS (
    SELECT mention_id, normalised_title AS typed
    FROM {{ match_mentions_by_title }}
    WHERE candidates = 0 AND normalised_title != ''
), close AS MATERIALIZED (
    -- This distance counts bytes, and a code point has at most four.
    SELECT mention_id, episode_id, typed, known_title AS known
    FROM unmatched
    JOIN {{ episode_titles }} ON length(known_title) BETWEEN length(typed) - 1 AND length(typed) + 1
    WHERE levenshtein(typed, known_title) <= 4
), near AS (
    SELECT DISTINCT mention_id, episode_id
    FROM (SELECT *, unnest(range(length(typed) + 1)) AS i FROM close)
    WHERE left(typed, i) = left(known, i)
        AND (typed[i + 2:] = known[i + 2:] OR typed[i + 1:] = known[i + 2:] OR typed[i + 2:] = known[i + 1:])
)
SELECT mention_id, typed AS normalised_title, count(episode_id) AS near_episodes,
    if(near_episodes = 1, min(episode_id), NULL) AS suggested_content_id
FROM unmatched
LEFT JOIN near USING (mention_id)
GROUP BY mention_id, typed
