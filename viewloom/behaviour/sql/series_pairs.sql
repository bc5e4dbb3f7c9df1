-- Both directions of every pair of series with at least five shared viewers.
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY series_name) AS size
    FROM (SELECT DISTINCT series_name, user_id FROM {{ views }})
)
SELECT a.series_name, b.series_name AS other_series, count(*) AS shared_viewers,
    a.size + b.size - count(*) AS all_viewers
FROM audiences AS a
JOIN audiences AS b ON a.user_id = b.user_id AND a.series_name != b.series_name
GROUP BY a.series_name, b.series_name, a.size, b.size
HAVING count(*) >= 5
