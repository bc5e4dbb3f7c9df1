WITH watched AS (
    SELECT content_id, sum(view_duration_minutes) / 60 AS hours
    FROM {{ viewing_enriched }}
    GROUP BY ALL
), tone AS (
    SELECT content_id, count(*) AS total, avg(sentiment_score) AS mean,
        count(*) FILTER (sentiment_score = 1) AS positive,
        count(*) FILTER (sentiment_score = -1) AS negative,
        count(*) FILTER (sentiment_score = 0) AS neutral
    FROM {{ mention_sentiment }}
    GROUP BY ALL
)
SELECT md5(content_id) AS content_sk, content_id, title, season_number, episode_number, release_date,
    production_type, year(release_date) AS release_year, duration_minutes, production_cost_euros,
    coalesce(hours, 0) AS total_viewing_hours,
    production_cost_euros / nullif(hours, 0) AS cost_per_viewing_hour,
    coalesce(total, 0) AS total_mentions, mean AS avg_sentiment_score,
    coalesce(positive, 0) AS positive_mentions, coalesce(negative, 0) AS negative_mentions,
    coalesce(neutral, 0) AS neutral_mentions,
    positive / total AS positive_rate, negative / total AS negative_rate
FROM {{ base_contents }} AS contents
LEFT JOIN watched USING (content_id)
LEFT JOIN tone USING (content_id)
