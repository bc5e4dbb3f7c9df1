SELECT session_id, user_id, viewing_date, version_no, country AS country_then, age AS age_then,
    user_country AS country_now, country IS DISTINCT FROM user_country AS has_moved,
    valid_from > viewing_date AS before_history
FROM {{ views }} AS views
JOIN {{ user_history }} AS history USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY valid_from > viewing_date, abs(viewing_date - valid_from)) = 1
