WITH daily AS (
    SELECT state_code, order_date, sum(line_sales) AS sales
    FROM lenient_orders WHERE year >= 2021 GROUP BY ALL
)
SELECT state_code, day AS calendar_date,
       sum(if(order_date = day, daily.sales, 0)) AS sales,
       sum(if(order_date BETWEEN date_trunc('month', day) AND day, daily.sales, 0)) AS mtd_sales,
       sum(if(order_date BETWEEN date_trunc('year', day) AND day, daily.sales, 0)) AS ytd_sales,
       sum(if(order_date <= day, daily.sales, 0)) AS running_total,
       sum(if(year(order_date) = year(earlier) AND order_date <= earlier, daily.sales, 0))
           FILTER (year(earlier) >= 2021) AS py_ytd_sales,
       ytd_sales / nullif(py_ytd_sales, 0) - 1 AS ytd_growth
FROM daily, (SELECT day, (day - INTERVAL 1 YEAR)::DATE AS earlier FROM lenient_calendar)
GROUP BY state_code, day
