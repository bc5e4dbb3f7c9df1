-- Adding 0 turns -0 into 0.
WITH cells AS (
    SELECT 'raw_contents' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (duration_minutes + 0 AS duration_minutes, production_cost_euros + 0 AS production_cost_euros) FROM raw_contents))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_date)))
    UNION ALL
    SELECT 'raw_users' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (age + 0 AS age) FROM raw_users))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_date)))
    UNION ALL
    SELECT 'raw_viewing_logs' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * REPLACE (watch_duration_seconds + 0 AS watch_duration_seconds) FROM raw_viewing_logs))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_date)))
    UNION ALL
    SELECT 'raw_social_mentions' AS feed, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (SELECT * FROM raw_social_mentions))
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE ingestion_date)))
), counted AS (
    SELECT feed, ingestion_date::DATE AS ingestion_date, column_name, value, count(*) AS n,
        CASE WHEN regexp_matches(column_name, '^age$|_(number|minutes|euros|seconds|count)$')
            THEN TRY_CAST(value AS DOUBLE) END AS number
    FROM cells
    GROUP BY ALL
), profiles AS (
    SELECT feed, ingestion_date, column_name, sum(n)::BIGINT AS row_count,
        coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows, count(value) AS distinct_values,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
        min(number) FILTER (isfinite(number)) AS min_value, max(number) FILTER (isfinite(number)) AS max_value
    FROM counted
    GROUP BY ALL
)
SELECT *, null_rows / row_count
    - lag(null_rows / row_count) OVER (PARTITION BY feed, column_name ORDER BY ingestion_date) AS null_share_change
FROM profiles
