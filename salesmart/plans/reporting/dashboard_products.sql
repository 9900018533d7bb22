WITH products AS (SELECT * FROM members WHERE dimension = 'product'),
review AS (
    SELECT member_id FROM products
    WHERE sales * 10000 > (SELECT median(sales * 10000) FROM products)
      AND margin < (SELECT median(margin) FROM products)
    ORDER BY place LIMIT 10
)
SELECT member_id AS product_id, member_name AS product_name, sales, profit, quantity, orders,
       margin, share, sales_rank, place AS position, cum_share,
       member_id IN (SELECT member_id FROM review) AS needs_review,
       place > member_count - 10 AS in_bottom10
FROM products
