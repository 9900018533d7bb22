SELECT order_id, row_id, product_id, location_id, salesperson_id, customer_id, order_date,
       quantity, price AS unit_price, line_sales
FROM clean_orders
