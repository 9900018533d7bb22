WITH classed AS (
    SELECT sheet_name, line_sales,
           CASE WHEN row_id IN (SELECT row_id FROM facts) THEN 'kept'
                WHEN row_id IN (SELECT row_id FROM clean_orders) THEN 'orphan'
                WHEN row_id IN (SELECT row_id FROM complete_rows) THEN 'repeat'
                ELSE 'null' END AS class
    FROM order_amounts
)
SELECT sheet_name, count(*) AS raw_rows,
       count(*) FILTER (class = 'null') AS null_rows,
       count(*) FILTER (class = 'repeat') AS repeat_rows,
       count(*) FILTER (class = 'orphan') AS orphan_rows,
       count(*) FILTER (class = 'kept') AS kept_rows,
       sum(if(class = 'repeat', line_sales, 0)) AS repeat_sales,
       sum(if(class = 'orphan', line_sales, 0)) AS orphan_sales,
       sum(if(class = 'kept', line_sales, 0)) AS kept_sales
FROM classed GROUP BY sheet_name
