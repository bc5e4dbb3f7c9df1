SELECT content_id, count(*) AS total_mentions,
    count(*) FILTER (sentiment_class = 2) AS positive_mentions,
    count(*) FILTER (sentiment_class = 0) AS negative_mentions,
    count(*) FILTER (sentiment_class = 1) AS neutral_mentions, avg(sentiment_score) AS avg_sentiment_score
FROM {{ mention_sentiment }}
WHERE content_id IS NOT NULL
GROUP BY content_id
