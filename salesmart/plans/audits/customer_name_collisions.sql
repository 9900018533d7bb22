WITH customers AS (
    SELECT customer_id, c.customer_name, count(order_id) > 0 AS is_active,
           coalesce(sum(line_sales), 0) AS sales
    FROM customer_sheet c LEFT JOIN facts USING (customer_id) GROUP BY 1, 2
)
SELECT customer_name, count(*) AS customer_ids, count(*) FILTER (is_active) AS active_ids,
       sum(sales) AS name_sales,
       first(customer_id ORDER BY sales DESC, customer_id) AS top_customer_id,
       customer_name || ' (' || top_customer_id || ')' AS top_label, max(sales) AS top_sales,
       name_sales / nullif(top_sales, 0) AS inflation
FROM customers WHERE customer_name IS NOT NULL GROUP BY customer_name HAVING count(*) > 1
