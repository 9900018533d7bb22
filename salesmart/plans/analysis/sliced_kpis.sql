WITH selected AS (SELECT * FROM facts WHERE current_price >= 100 AND customer_id != 'CU-1'),
states AS (
    SELECT state_code, sum(population) AS population, sum(revenue) AS revenue
    FROM (VALUES ('XB'), ('XD'), ('XF')) AS chosen (state_code)
    LEFT JOIN location_sheet USING (state_code) LEFT JOIN annual_budgets USING (location_id)
    GROUP BY state_code
),
cells AS (
    SELECT states.*, range AS month,
           sum(if(year = 2022 AND month_number = range, line_sales, 0)) AS sales,
           sum(if(year = 2021 AND month_number = range, line_sales, 0)) AS py_sales,
           sum(if(year = 2022 AND month_number <= range, line_sales, 0)) AS ytd_sales
    FROM range(4, 10), states LEFT JOIN selected USING (state_code)
    GROUP BY ALL
)
SELECT state_code, month AS month_number, sales, sales / nullif(sum(sales) OVER (), 0) AS share,
       py_sales, ytd_sales, revenue::DOUBLE * allocation AS budget,
       1000 * sales / nullif(population, 0) AS sales_per_1k
FROM cells LEFT JOIN allocations ON month_number = month
