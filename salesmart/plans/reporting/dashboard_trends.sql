SELECT order_date, sales,
       CASE WHEN row_number() OVER (ORDER BY order_date) >= 30
            THEN avg(sales) OVER (ORDER BY order_date ROWS 29 PRECEDING) END AS avg_30,
       sum(sales) OVER (ORDER BY order_date) AS running_total,
       sales * count(*) OVER () > 2 * sum(sales) OVER () AS is_spike,
       sum(sales) OVER (PARTITION BY year, month(order_date)) AS month_sales,
       CASE WHEN year IN (2021, 2022)
            THEN sum(sales) OVER (PARTITION BY year, quarter(order_date)) END AS quarter_sales
FROM (SELECT order_date, year, sum(line_sales) AS sales FROM facts GROUP BY ALL)
