SELECT series_name, count(mention_id) AS total_mentions,
    count(*) FILTER (sentiment_score = 1) AS positive_mentions,
    count(*) FILTER (sentiment_score = -1) AS negative_mentions,
    count(*) FILTER (sentiment_score = 0) AS neutral_mentions, avg(sentiment_score) AS avg_sentiment_score
FROM {{ base_contents }} AS contents
LEFT JOIN {{ mention_sentiment }} AS mentions USING (content_id)
WHERE production_type = 'Original'
GROUP BY series_name
