WITH products AS (
    SELECT *, CASE WHEN contains(product_name, ' ')
                   THEN trim(product_name[instr(product_name, ' '):], ' ') END AS remainder
    FROM product_sheet
)
SELECT product_id, product_name, unit_cost, current_price AS list_price,
       CASE WHEN remainder SIMILAR TO '[0-9]{1,18}' THEN remainder::BIGINT END AS product_sort,
       (current_price - unit_cost) / nullif(current_price, 0) AS unit_margin,
       row_number() OVER (ORDER BY product_sort NULLS LAST, product_id) AS position
FROM products
