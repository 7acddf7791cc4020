SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS full_date,
       year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month_num,
       rpad(monthname(d), 9, ' ') AS month_name, strftime(d, '%b') AS month_short,
       strftime(d, '%Y-%m') AS year_month, week(d)::INT AS week_of_year,
       dayofweek(d)::INT AS day_of_week,
       rpad(dayname(d), 9, ' ') AS day_name, strftime(d, '%a') AS day_short,
       day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
       isodow(d) > 5 AS is_weekend, isodow(d) <= 5 AS is_weekday,
       year(d)::INT AS fiscal_year, quarter(d)::INT AS fiscal_quarter
FROM generate_series(DATE '2010-01-01', DATE '2030-12-31', INTERVAL 1 DAY) AS calendar (d)
