WITH daily AS (
    SELECT county, order_date, sum(line_sales) AS day_sales
    FROM lenient_orders WHERE year >= 2021 GROUP BY ALL
),
grid AS (SELECT * FROM (SELECT DISTINCT county FROM daily), lenient_calendar)
SELECT grid.county, day AS calendar_date, sum(day_sales) FILTER (order_date = day) AS sales,
       count(order_date) AS selling_days, avg(day_sales) AS moving_avg
FROM grid
LEFT JOIN daily ON daily.county IS NOT DISTINCT FROM grid.county
               AND order_date BETWEEN day - 29 AND day
GROUP BY grid.county, day
