WITH any_year AS (
    SELECT * FROM facts
    WHERE month_number IN (3, 4, 11, 12) AND state_code IN ('XB', 'XD', 'XM')
      AND current_price >= 50 AND customer_id != 'CU-1' AND salesperson_id != 'REP-1'
),
budgets AS (
    SELECT 'budget' AS page, location_id AS member, revenue::DOUBLE * (
        SELECT sum(allocation) FROM allocations WHERE month_number IN (3, 4, 11, 12)
    ) AS amount
    FROM annual_budgets JOIN location_sheet USING (location_id)
    WHERE state_code IN ('XB', 'XD', 'XM')
),
lines AS (
    SELECT unnest(['products', 'customers', 'team', 'territory', 'budget', 'trends', 'executive']) AS page,
           unnest([product_id, customer_id, salesperson_id, location_id, location_id,
                   order_date::VARCHAR, 'all']) AS member,
           line_sales
    FROM any_year WHERE year = 2022
    UNION ALL BY NAME SELECT 'executive' AS page, 'all' AS member
    UNION ALL BY NAME SELECT page, member FROM budgets
)
SELECT page, member, sales,
       sales / nullif((SELECT sum(line_sales) FROM any_year WHERE year = 2022), 0) AS share,
       dense_rank() OVER (PARTITION BY page ORDER BY sales DESC) AS sales_rank, py_sales,
       if(page = 'budget', coalesce(amount, 0), NULL) AS budget
FROM (SELECT page, member, coalesce(sum(line_sales), 0) AS sales FROM lines GROUP BY ALL)
LEFT JOIN budgets USING (page, member)
LEFT JOIN (
    SELECT 'team' AS page, salesperson_id AS member, sum(line_sales) AS py_sales
    FROM any_year WHERE year = 2021 GROUP BY ALL
) USING (page, member)
