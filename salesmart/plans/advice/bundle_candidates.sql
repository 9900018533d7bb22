WITH products AS (
    SELECT member_id AS product_id, sales, place > member_count - 10 AS is_weak
    FROM members WHERE dimension = 'product'
),
purchases AS (SELECT DISTINCT customer_id, products.* FROM facts JOIN products USING (product_id)),
partners AS (
    SELECT own.product_id, other.product_id AS partner_id, count(*) AS shared_customers,
           row_number() OVER (
               PARTITION BY own.product_id
               ORDER BY count(*) DESC, other.sales DESC, other.product_id
           ) AS place
    FROM purchases own JOIN purchases other USING (customer_id)
    WHERE own.is_weak AND NOT other.is_weak
    GROUP BY own.product_id, other.product_id, other.sales
    QUALIFY place <= 3
)
SELECT product_id, coalesce(place, 1) AS position, sales, buyers, partner_id,
       coalesce(shared_customers, 0) AS shared_customers
FROM (SELECT product_id, sales, count(*) AS buyers FROM purchases WHERE is_weak GROUP BY ALL)
LEFT JOIN partners USING (product_id)
