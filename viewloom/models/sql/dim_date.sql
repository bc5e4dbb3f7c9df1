SELECT strftime(day, '%Y%m%d')::BIGINT AS date_sk, day::DATE AS full_date, year(day) AS year,
    quarter(day) AS quarter, month(day) AS month, strftime(day, '%U')::BIGINT AS week_number,
    dayname(day) AS day_of_week, isodow(day) >= 6 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS days(day)
