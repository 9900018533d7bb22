SELECT customer_id, customer_label,
       sum(line_sales) FILTER (year = 2021) AS sales_2021,
       sum(line_sales) FILTER (year = 2022) AS sales_2022,
       sum(line_sales) FILTER (year = 2023) AS sales_2023,
       sales_2022 / nullif(sales_2021, 0) - 1 AS growth
FROM facts WHERE year BETWEEN 2021 AND 2023 GROUP BY customer_id, customer_label
