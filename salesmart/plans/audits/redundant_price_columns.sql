WITH comparisons (check_name, difference) AS (
    SELECT 'discount_is_zero', discount FROM product_sheet
    UNION ALL SELECT 'original_equals_current', original_sale_price - current_price
              FROM product_sheet
    UNION ALL SELECT 'order_equals_current', price - current_price
              FROM order_rows JOIN product_sheet USING (product_id)
)
SELECT checks.check_name, count(difference) AS rows_compared,
       count(comparisons.check_name) - count(difference) AS rows_skipped,
       count(*) FILTER (difference != 0) AS violations,
       max(abs(difference))::DECIMAL(38, 4) AS max_difference, violations = 0 AS holds
FROM (VALUES ('discount_is_zero'), ('original_equals_current'), ('order_equals_current'))
    AS checks (check_name)
LEFT JOIN comparisons ON comparisons.check_name = checks.check_name
GROUP BY checks.check_name
