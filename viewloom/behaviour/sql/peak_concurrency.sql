WITH played AS (SELECT * FROM {{ views }} WHERE watch_duration_seconds > 0),
events AS (
    SELECT epoch_us(start_timestamp) AS instant, 1 AS step FROM played
    UNION ALL SELECT epoch_us(start_timestamp) + watch_duration_seconds * 1000000, -1 FROM played
    UNION ALL SELECT DISTINCT epoch_us(viewing_date::TIMESTAMP), 0 FROM played
), levels AS (
    SELECT *, sum(step) OVER (ORDER BY instant RANGE UNBOUNDED PRECEDING) AS playing FROM events
)
SELECT make_timestamp(instant)::DATE AS viewing_date, count(*) FILTER (step = 1) AS views_started,
    max(playing)::BIGINT AS peak_views,
    make_timestamptz(first(instant ORDER BY playing DESC, instant)) AS peak_at
FROM levels
GROUP BY 1
HAVING views_started > 0
