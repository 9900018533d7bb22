SELECT 'Sales trend | ' || (
           SELECT if(count(DISTINCT year(day)) = 1, max(year(day))::VARCHAR, 'All years')
           FROM clean_calendar
       ) AS title,
       coalesce(sum(line_sales), 0) AS sales, coalesce(sum(total_cost), 0) AS cost,
       sales - cost AS profit, profit / nullif(sales, 0) AS margin,
       count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       avg(line_sales) AS avg_order_value,
       sales / nullif(sum(quantity), 0) AS avg_selling_price,
       profit / nullif(sum(quantity), 0) AS profit_per_unit,
       count(DISTINCT customer_id) AS active_customers
FROM facts
