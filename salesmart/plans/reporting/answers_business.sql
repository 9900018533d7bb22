WITH totals AS (
    SELECT coalesce(sum(line_sales), 0) AS sales, coalesce(sum(gross_profit), 0) AS profit,
           coalesce(sum(line_sales) FILTER (year = 2021), 0) AS sales_2021,
           coalesce(sum(line_sales) FILTER (year = 2022), 0) AS sales_2022,
           count(*) FILTER (year = 2021) AS orders_2021,
           count(*) FILTER (year = 2022) AS orders_2022
    FROM facts
),
windows AS (
    SELECT range AS year, coalesce(sum(line_sales), 0) AS sales
    FROM range(2021, 2024)
    LEFT JOIN (
        SELECT * FROM facts
        WHERE strftime(order_date, '%m%d') <= (SELECT strftime(max(order_date), '%m%d') FROM facts)
    ) ON year = range
    GROUP BY range
)
SELECT 'sales' AS item, NULL::BIGINT AS year, sales::DOUBLE AS value FROM totals
UNION ALL SELECT 'profit', NULL, profit FROM totals
UNION ALL SELECT 'margin', NULL, profit / nullif(sales, 0) FROM totals
UNION ALL SELECT 'year_sales', year, sum(line_sales) FROM facts GROUP BY year
UNION ALL SELECT 'year_orders', year, count(*) FROM facts GROUP BY year
UNION ALL SELECT 'sales_growth', 2021, sales_2022 / nullif(sales_2021, 0) - 1 FROM totals
UNION ALL SELECT 'orders_growth', 2021, orders_2022 / nullif(orders_2021, 0) - 1 FROM totals
UNION ALL SELECT 'ytd_growth', year,
                 (SELECT sales FROM windows WHERE year = 2023) / nullif(sales, 0) - 1
          FROM windows WHERE year < 2023
