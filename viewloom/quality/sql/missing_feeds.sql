WITH sizes AS {{ delivery_sizes }},
days AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS day
    FROM sizes
), expected AS (
    SELECT day, unnest(['raw_contents', 'raw_users', 'raw_viewing_logs', 'raw_social_mentions']) AS name
    FROM days
)
SELECT day AS ingestion_date, name AS feed,
    (SELECT count(*) FROM sizes WHERE sizes.ingestion_date = day) AS feeds_present,
    (SELECT max(sizes.ingestion_date) FROM sizes WHERE sizes.feed = name AND sizes.ingestion_date < day)
        AS last_delivery
FROM expected
WHERE NOT EXISTS (SELECT 1 FROM sizes WHERE sizes.feed = name AND sizes.ingestion_date = day)
