SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY sales DESC, product_id) AS position,
       product_id, product_name, sales,
       sales / nullif(sum(sales) OVER (PARTITION BY month_start), 0) AS share
FROM (
    SELECT month_start, product_id, product_name, sum(line_sales) AS sales
    FROM clean_orders WHERE known_product_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
