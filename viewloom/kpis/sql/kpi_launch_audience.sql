-- The logs cover 2025-09-01 to 2025-11-29.
SELECT content_id, release_date,
    count(*) FILTER (viewing_date < release_date) AS views_before_release,
    CASE WHEN release_date BETWEEN '2025-09-01' AND '2025-11-29'
        THEN count(*) FILTER (viewing_date = release_date) END AS views_1d,
    CASE WHEN release_date BETWEEN '2025-09-01' AND '2025-11-23'
        THEN count(*) FILTER (viewing_date BETWEEN release_date AND release_date + 6) END AS views_7d,
    CASE WHEN release_date BETWEEN '2025-09-01' AND '2025-11-02'
        THEN count(*) FILTER (viewing_date BETWEEN release_date AND release_date + 27) END AS views_28d
FROM {{ base_contents }} AS contents
LEFT JOIN (SELECT content_id, viewing_date FROM {{ views }}) USING (content_id)
WHERE release_date IS NOT NULL
GROUP BY 1, 2
