-- The enriched sessions that reach the fact table, with the reporting band of the viewer's age.
SELECT *,
    viewing_date - dayofweek(viewing_date)::INT AS week_start,
    CASE WHEN user_age < 3 THEN 'under 3' WHEN user_age < 6 THEN '3-5' WHEN user_age < 9 THEN '6-8'
        WHEN user_age < 13 THEN '9-12' WHEN user_age < 18 THEN '13-17' WHEN user_age < 25 THEN '18-24'
        WHEN user_age < 35 THEN '25-34' WHEN user_age < 45 THEN '35-44' WHEN user_age < 55 THEN '45-54'
        WHEN user_age >= 55 THEN '55+' END AS age_band
FROM {{ viewing_enriched }}
WHERE device_type IS NOT NULL AND os IS NOT NULL
    AND viewing_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30'
