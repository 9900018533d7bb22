WITH complete AS (SELECT * FROM facts WHERE year IN (2021, 2022)),
months AS (SELECT month_number, sum(line_sales) AS sales FROM complete GROUP BY 1)
SELECT 'best_months' AS item, row_number() OVER (ORDER BY sales DESC, month_number) AS position,
       month_number::VARCHAR AS label, sales
FROM months QUALIFY position <= 3
UNION ALL
SELECT 'weakest_months', row_number() OVER (ORDER BY sales, month_number) AS n,
       month_number::VARCHAR, sales
FROM months QUALIFY n <= 3
UNION ALL
SELECT 'quarters', row_number() OVER (ORDER BY quarter(order_date)),
       'Q' || quarter(order_date), sum(line_sales)
FROM complete GROUP BY quarter(order_date)
UNION ALL
SELECT 'biggest_days', row_number() OVER (ORDER BY sum(line_sales) DESC, order_date) AS n,
       strftime(order_date, '%d-%b-%Y'), sum(line_sales)
FROM facts GROUP BY order_date QUALIFY n <= 3
