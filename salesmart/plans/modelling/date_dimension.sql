SELECT day AS calendar_date, year(day) AS year, 'Q' || quarter(day) AS quarter,
       year(day) || '-Q' || quarter(day) AS year_quarter, month(day) AS month_number,
       monthname(day) AS month_name, monthname(day)[:3] AS month_short,
       strftime(day, '%Y-%m') AS year_month, strftime(day, '%Y%m')::BIGINT AS year_month_sort,
       dayofmonth(day) AS day_of_month, dayname(day)[:3] AS day_name, isodow(day) AS day_of_week,
       weekofyear(day) AS iso_week,
       dense_rank() OVER (PARTITION BY year(day) ORDER BY date_trunc('week', day)) AS week_of_year
FROM clean_calendar
