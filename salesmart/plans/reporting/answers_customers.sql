WITH customers AS (
    SELECT *, member_name || ' (' || member_id || ')' AS label
    FROM members WHERE dimension = 'customer'
)
SELECT 'top_sales' AS item, place AS position, member_id, label, sales::DOUBLE AS value
FROM customers WHERE place <= 10
UNION ALL
SELECT 'top_profit', row_number() OVER (ORDER BY profit DESC, member_id) AS n,
       member_id, label, profit
FROM customers QUALIFY n <= 5
UNION ALL
SELECT 'most_orders', row_number() OVER (ORDER BY orders DESC, member_id) AS n,
       member_id, label, orders
FROM customers QUALIFY n = 1
UNION ALL
SELECT 'customer_count', 1, NULL, NULL, count(*) FROM customers
UNION ALL
SELECT 'top10_share', 1, NULL, NULL, sum(share) FROM customers WHERE place <= 10
