WITH pages(dimension, member_id) AS (
    VALUES ('product', 'SKU-1'), ('customer', 'CU-1'), ('salesperson', 'REP-1'), ('location', 'LOC-1')
),
lines AS (
    SELECT dimension, member_id, line_sales, gross_profit,
           unnest(['total', 'month', 'product', 'customer', 'salesperson', 'location']) AS breakdown,
           unnest(['all', strftime(order_date, '%Y-%m'), product_id, customer_id, salesperson_id,
                   location_id]) AS item
    FROM member_facts JOIN pages USING (dimension, member_id) WHERE year IN (2022, 2023)
    UNION ALL BY NAME SELECT *, 'total' AS breakdown, 'all' AS item FROM pages
)
SELECT *, profit / nullif(sales, 0) AS margin,
       sales / nullif(sum(sales) FILTER (breakdown = 'total') OVER (PARTITION BY dimension), 0) AS share,
       dense_rank() OVER (PARTITION BY dimension, breakdown ORDER BY sales DESC) AS sales_rank
FROM (
    SELECT dimension, member_id, breakdown, item, coalesce(sum(line_sales), 0) AS sales,
           coalesce(sum(gross_profit), 0) AS profit, count(line_sales) AS orders
    FROM lines WHERE breakdown != dimension GROUP BY ALL
)
