WITH annual AS (SELECT revenue FROM budget_sheet JOIN location_sheet USING (location_id)),
season AS (SELECT month_number, allocation FROM budget_sheet WHERE month_number IS NOT NULL),
months AS (
    SELECT last_day(day) AS month_end, count(*) / dayofmonth(month_end) AS covered
    FROM clean_calendar GROUP BY month_end
),
tables (table_name, row_count, total) AS (
    SELECT 'Fact_Sales', count(*), sum(line_sales)::DOUBLE FROM clean_orders
    UNION ALL SELECT 'Dim_Product', count(*), sum(current_price) FROM product_sheet
    UNION ALL SELECT 'Dim_Location', count(*), sum(population) FROM location_sheet
    UNION ALL SELECT 'Dim_Customer', count(*), sum(length(customer_name || customer_id) + 3)
              FROM customer_sheet
    UNION ALL SELECT 'Dim_Salesperson', count(*), sum(length(salesperson_name))
              FROM salesperson_sheet
    UNION ALL SELECT 'Dim_Date', count(*), sum(weekofyear(day)) FROM clean_calendar
    UNION ALL SELECT 'Budget_Annual', count(*), sum(revenue) FROM annual
    UNION ALL SELECT 'Budget_Season', count(*), sum(allocation) FROM season
    UNION ALL SELECT 'Fact_Budget', count(*), sum(revenue * allocation * covered)
              FROM annual, months JOIN season ON month_number = month(month_end)
)
SELECT table_name, row_count, coalesce(total, 0) AS total FROM tables
