WITH expected AS (
    SELECT content_id, title,
        regexp_replace(replace(lower(series_name), ' ', '_'), '[,:]', '', 'g')
            || printf('_s%02de%02d', season_number, episode_number) AS expected_id,
        series_name || printf(' - S%02dE%02d', season_number, episode_number) AS expected_title
    FROM {{ base_contents }}
)
SELECT content_id, expected_id, expected_title,
    coalesce(content_id = expected_id, false) AS id_matches,
    coalesce(title = expected_title, false) AS title_matches,
    count(expected_id) OVER (PARTITION BY expected_id) AS episodes_with_id
FROM expected
