SELECT order_id, count(*) AS entries, count(DISTINCT sheet_name) AS sheets,
       count(DISTINCT (product_id, location_id, sales_person_id, customer_id,
                       order_date, quantity, price)) AS versions,
       concat_ws(',',
           if(count(DISTINCT product_id) > 1, 'product_id', NULL),
           if(count(DISTINCT location_id) > 1, 'location_id', NULL),
           if(count(DISTINCT sales_person_id) > 1, 'sales_person_id', NULL),
           if(count(DISTINCT customer_id) > 1, 'customer_id', NULL),
           if(count(DISTINCT order_date) > 1, 'order_date', NULL),
           if(count(DISTINCT quantity) > 1, 'quantity', NULL),
           if(count(DISTINCT price) > 1, 'price', NULL)) AS differing,
       min(row_id) AS kept_row_id, arg_min(line_sales, row_id) AS kept_sales,
       sum(line_sales) - kept_sales AS dropped_sales
FROM complete_rows GROUP BY order_id HAVING count(*) > 1
