WITH products AS (SELECT * FROM members WHERE dimension = 'product')
SELECT member_id AS product_id, member_name AS product_name, sales, cost, margin,
       margin + 0.05 AS target_margin, cost / ((1 - target_margin) * sales) - 1 AS price_rise,
       0.05 * sales / cost AS cost_cut, sales * price_rise AS extra_profit
FROM products
WHERE sales > 0 AND sales * 10000 > (SELECT median(sales * 10000) FROM products)
  AND cost IS NOT NULL AND 5 * (sales - cost) < sales
