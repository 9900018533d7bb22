SELECT order_id, row_id, order_date, product_id, county, customer_label, line_sales,
       line_profit AS profit
FROM facts
