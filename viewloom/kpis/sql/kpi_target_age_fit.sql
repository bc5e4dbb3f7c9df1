WITH aged AS (
    SELECT *, TRY_CAST(regexp_extract(target_age_group, '^(\d+)-\d', 1) AS INT) AS youngest,
        TRY_CAST(regexp_extract(target_age_group, '^\d+-(\d+)', 1) AS INT) AS oldest
    FROM {{ views }}
)
SELECT series_name, target_age_group, count(*) AS views,
    count(*) FILTER (user_age < youngest) AS younger_views,
    count(*) FILTER (user_age BETWEEN youngest AND oldest) AS on_target_views,
    count(*) FILTER (user_age > oldest) AS older_views, younger_views / count(*) AS younger_share
FROM aged
WHERE user_age IS NOT NULL AND youngest <= oldest
GROUP BY 1, 2
