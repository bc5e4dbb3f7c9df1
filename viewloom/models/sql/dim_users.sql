SELECT md5(user_id) AS user_sk, user_id, country, age,
    DATE '2025-11-30' - registration_date AS days_since_registration
FROM {{ base_users }}
