SELECT order_id, product_id, location_id, salesperson_id, customer_id, order_date, quantity,
       price AS unit_price, product_name, city, county, state_code, salesperson_name,
       customer_label, line_sales, total_cost, line_profit AS profit,
       year, quarter(order_date) AS quarter, month_number, month_start
FROM facts
