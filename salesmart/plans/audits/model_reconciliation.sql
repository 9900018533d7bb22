WITH parts (month_start, part, line_sales) AS (
    SELECT month_start, 'lenient', line_sales FROM lenient_orders
    UNION ALL SELECT month_start, 'incomplete', line_sales
              FROM lenient_orders ANTI JOIN complete_rows USING (row_id)
    UNION ALL SELECT month_start, 'orphan', line_sales
              FROM lenient_orders SEMI JOIN complete_rows USING (row_id) WHERE unmatched_ids > 0
    UNION ALL SELECT month_start, 'replacement', line_sales
              FROM facts ANTI JOIN lenient_orders USING (row_id)
    UNION ALL SELECT month_start, 'strict', line_sales FROM facts
)
SELECT month_start,
       sum(if(part = 'lenient', line_sales, 0)) AS lenient_sales,
       sum(if(part = 'incomplete', line_sales, 0)) AS incomplete_sales,
       sum(if(part = 'orphan', line_sales, 0)) AS orphan_sales,
       sum(if(part = 'replacement', line_sales, 0)) AS replacement_sales,
       sum(if(part = 'strict', line_sales, 0)) AS strict_sales
FROM parts GROUP BY month_start
