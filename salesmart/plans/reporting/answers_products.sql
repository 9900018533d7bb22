WITH products AS (SELECT * FROM members WHERE dimension = 'product')
SELECT 'top_sales' AS item, place AS position, member_id, member_name AS label,
       sales::DOUBLE AS value
FROM products WHERE place <= 10
UNION ALL
SELECT 'top_profit', row_number() OVER (ORDER BY profit DESC, member_id) AS n,
       member_id, member_name, profit
FROM products QUALIFY n <= 10
UNION ALL
SELECT 'top_quantity', row_number() OVER (ORDER BY quantity DESC, member_id) AS n,
       member_id, member_name, quantity
FROM products QUALIFY n <= 5
UNION ALL
SELECT 'lowest_margin', row_number() OVER (ORDER BY margin, member_id) AS n,
       member_id, member_name, margin
FROM products WHERE margin IS NOT NULL QUALIFY n <= 8
UNION ALL
SELECT 'high_sales_low_margin', row_number() OVER (ORDER BY place), member_id, member_name, margin
FROM products WHERE sales * 10000 > (SELECT median(sales * 10000) FROM products) AND margin < 0.2
UNION ALL
SELECT 'product_count', 1, NULL, NULL, count(*) FROM products
UNION ALL
SELECT 'top10_share', 1, NULL, NULL, sum(share) FROM products WHERE place <= 10
UNION ALL
SELECT 'pareto_count', 1, NULL, NULL, least(count(*) FILTER (cum_share <= 0.8) + 1, count(*))
FROM products
