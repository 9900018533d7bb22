SELECT * EXCLUDE (mean_price, days),
       profit / nullif(sales, 0) AS margin, sales / nullif(orders, 0) AS avg_order_value,
       sales / nullif(quantity, 0) AS avg_selling_price,
       profit / nullif(quantity, 0) AS profit_per_unit,
       mean_price AS avg_line_price, sales / nullif(days, 0) AS daily_avg_sales
FROM (
    SELECT ['year_state', 'year', 'state', 'total'][grouping(year, state_code) + 1] AS level,
           year, state_code, coalesce(sum(line_sales), 0) AS sales,
           coalesce(sum(total_cost), 0) AS cost, sales - cost AS profit,
           coalesce(sum(quantity), 0)::BIGINT AS quantity, count(*) AS orders,
           count(DISTINCT customer_id) AS active_customers,
           count(DISTINCT location_id) AS locations_sold_in,
           avg(price) AS mean_price, count(DISTINCT order_date) AS days
    FROM lenient_orders GROUP BY CUBE (year, state_code)
)
