WITH watched AS (
    SELECT content_id, event_date, count(DISTINCT session_id) AS starts
    FROM {{ timely_log_rows }}
    GROUP BY ALL
), posts AS (
    SELECT content_id, make_timestamp(epoch_us(publication_timestamp))::DATE AS event_date, mention_id,
        max(likes_count) AS most_likes
    FROM {{ clean_mention_rows }}
    WHERE ingestion_date - event_date BETWEEN 0 AND 90
    GROUP BY ALL
)
SELECT content_id, event_date, coalesce(max(starts), 0) AS sessions, count(mention_id) AS mentions,
    coalesce(sum(most_likes), 0)::BIGINT AS likes
FROM watched
FULL JOIN posts USING (content_id, event_date)
WHERE content_id IS NOT NULL
GROUP BY 1, 2
