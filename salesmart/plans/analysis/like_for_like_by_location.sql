SELECT location_id, cutoff_date,
       sum(if(year = year(cutoff_date), line_sales, 0)) AS sales_now,
       sum(if(year = year(cutoff_date) - 1, line_sales, 0)) AS sales_1y_ago,
       sum(if(year = year(cutoff_date) - 2, line_sales, 0)) AS sales_2y_ago,
       sales_now / nullif(sales_1y_ago, 0) - 1 AS growth_1y,
       sales_now / nullif(sales_2y_ago, 0) - 1 AS growth_2y
FROM (SELECT *, max(order_date) OVER () AS cutoff_date FROM facts)
WHERE year >= year(cutoff_date) - 2
  AND strftime(order_date, '%m%d') <= strftime(cutoff_date, '%m%d')
GROUP BY location_id, cutoff_date
