WITH windows AS (
    SELECT days::BIGINT AS days, (SELECT max(order_date) FROM lenient_orders) - days + 1 AS start
    FROM unnest([7, 14, 30, 90, 180, 360]) AS lengths (days)
)
SELECT days, state_code, start AS window_start, sum(line_sales) AS sales,
       sum(quantity)::BIGINT AS quantity, count(*) AS orders,
       count(DISTINCT customer_id) AS active_customers, avg(line_sales) AS avg_order_value
FROM windows JOIN lenient_orders ON order_date >= start
GROUP BY ALL
