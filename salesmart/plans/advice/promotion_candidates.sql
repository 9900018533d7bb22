WITH products AS (SELECT * FROM members WHERE dimension = 'product')
SELECT member_id AS product_id, member_name AS product_name, sales, profit, margin,
       row_number() OVER (ORDER BY profit DESC, member_id) AS position
FROM products
WHERE sales > 0 AND sales * 10000 > (SELECT median(sales * 10000) FROM products)
  AND cost IS NOT NULL AND 5 * profit >= 2 * sales
