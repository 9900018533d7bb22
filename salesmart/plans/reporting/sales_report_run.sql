WITH pages (page, members, sales) AS (
    SELECT 'executive', count(DISTINCT month_start), sum(line_sales) FROM facts
    UNION ALL SELECT 'trends', count(DISTINCT order_date), sum(line_sales) FROM facts
    UNION ALL SELECT 'products', count(DISTINCT product_id), sum(line_sales) FROM facts
    UNION ALL SELECT 'customers', count(DISTINCT customer_id), sum(line_sales) FROM facts
    UNION ALL SELECT 'team', count(DISTINCT salesperson_id), sum(line_sales) FROM facts
    UNION ALL SELECT 'territory', count(DISTINCT location_id), sum(line_sales) FROM facts
    UNION ALL
    SELECT 'budget', count(DISTINCT location_id), sum(line_sales)
    FROM (SELECT * FROM facts WHERE year IN (2021, 2022))
    FULL JOIN annual_budgets USING (location_id)
)
SELECT page, members, coalesce(sales, 0) AS sales FROM pages
