SELECT series_name, count(*) AS episodes,
    count(*) FILTER (total_viewing_hours = 0) AS unwatched_episodes,
    sum(production_cost_euros)::BIGINT AS cost_euros, sum(total_viewing_hours) AS viewing_hours,
    cost_euros / nullif(viewing_hours, 0) AS cost_per_viewing_hour
FROM {{ dim_content }} AS episodes
JOIN (SELECT content_id, series_name FROM {{ base_contents }}) USING (content_id)
WHERE production_type = 'Original' AND production_cost_euros IS NOT NULL
GROUP BY series_name
