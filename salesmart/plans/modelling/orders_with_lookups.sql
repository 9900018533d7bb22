SELECT order_id, row_id, order_date, line_sales, total_cost,
       product_name, city, salesperson_name, customer_name, unmatched_ids
FROM lenient_orders
