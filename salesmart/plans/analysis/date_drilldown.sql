SELECT CASE WHEN year IS NULL THEN 'total' WHEN quarter IS NULL THEN 'year'
            WHEN month_number IS NULL THEN 'quarter' WHEN day_of_month IS NULL THEN 'month'
            ELSE 'day' END AS level,
       year, quarter, month_number, day_of_month,
       coalesce(sum(line_sales), 0) AS sales, coalesce(sum(gross_profit), 0) AS profit,
       count(*) AS orders, count(DISTINCT customer_id) AS active_customers
FROM (
    SELECT *, quarter(order_date) AS quarter, dayofmonth(order_date) AS day_of_month
    FROM lenient_orders
)
GROUP BY ROLLUP (year, quarter, month_number, day_of_month)
